"""Token ids equal the tokenizers library's, and come back from the files."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import bpe, token_store


def expected_ids(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {x["doc_id"]: tokenizer.encode(x["text"] or "", add_special_tokens=False).ids for x in rows}


def test_round_trip_of_odd_texts(odd_docs, no_docs, tokenizer_file):
    rows = odd_docs.collect()
    want = expected_ids(tokenizer_file, rows)
    got = bpe.decode_ids(bpe.encode_texts(odd_docs, tokenizer_file), tokenizer_file).collect()
    assert {x["doc_id"]: x["ids"] for x in got} == want
    assert {x["doc_id"]: x["text"] for x in got} == {x["doc_id"]: x["text"] or "" for x in rows}
    assert bpe.encode_texts(no_docs, tokenizer_file).count() == 0


def test_random_texts_encode_like_the_library(tokenizer_file):
    with open(tokenizer_file, "rb") as f:
        pairs = bpe.BytePairs(f.read())
    random.seed(3)
    symbols = [*"ab 'stvmréÑ_1²½\n\t\r\x1c\x85　…—一😀", "<|endoftext|>", "'re", "  ", " \n", "tion", "the"]
    texts = ["".join(random.choices(symbols, k=random.randint(1, 40))) for _ in range(5000)]
    got = [y for ids, n in pairs.pieces.batches(pa.array(texts)) for y in np.split(ids, np.cumsum(n)[:-1])]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert [x.tolist() for x in got] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_a_worker_remembers_few_pairs(tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_PAIRS", 10)
    with open(tokenizer_file, "rb") as f:
        pairs = bpe.BytePairs(f.read())
    text = "unquestionably incomprehensible counterrevolutionaries misremembered " * 3
    (ids, _), = pairs.pieces.batches(pa.array([text]))
    assert 0 < len(pairs.beside) <= 10
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_cut_ids_decode_with_replacement(spark, tokenizer_file):
    with open(tokenizer_file, "rb") as f:
        pairs = bpe.BytePairs(f.read())
    first = pairs.encode_piece("😀")[:1]
    row = spark.createDataFrame([(1, first), (2, None)], "doc_id long, ids array<int>")
    got = {x["doc_id"]: x["text"] for x in bpe.decode_ids(row, tokenizer_file).collect()}
    assert got == {1: Tokenizer.from_file(tokenizer_file).decode(first, skip_special_tokens=False), 2: ""}


def test_any_token_is_read_by_itself():
    for n in (0, 1, 511, 512, 513, 3000):
        ids = np.random.default_rng(n).choice([0, 255, 256, 50_000, 65_536, 20_000_000], n)
        levels = token_store.pack(ids)
        assert token_store.unpack(levels).tolist() == ids.tolist()
        assert [token_store.token_at(levels, i) for i in range(n)] == ids.tolist()


def test_store_keeps_documents_in_order(spark, odd_docs, no_docs, tokenizer_file, scratch):
    token_store.write_token_store(odd_docs, tokenizer_file, f"{scratch}/tokens")
    got = token_store.read_document_spans(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    at, want = 0, []
    for doc_id, ids in sorted(expected_ids(tokenizer_file, odd_docs.collect()).items()):
        ids = np.array([*ids, 0], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(x) for x in got] == want
    token_store.write_token_store(no_docs, tokenizer_file, f"{scratch}/none")
    assert token_store.read_document_spans(spark, f"{scratch}/none").count() == 0


def test_digests_of_a_corpus(spark, small_dir, tokenizer_file):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).collect()
    got = {x["doc_id"]: x for x in bpe.token_round_trip(spark, small_dir).collect()}
    for doc_id, ids in expected_ids(tokenizer_file, docs).items():
        assert got[doc_id]["n_tokens"] == len(ids)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    same = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("want"))
    assert {x["doc_id"]: x["want"] for x in same.collect()} == {i: x["decoded_sha256"] for i, x in got.items()}

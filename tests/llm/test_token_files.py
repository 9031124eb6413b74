"""Token files give back what the tokenizer said."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from periodmart.llm.token_files import TokenFile, find_token, pack_shard, read_documents, write_token_files
from periodmart.session import fresh_folder

SCHEMA = "doc_id long, text string, ids string, part string"
# Made-up documents: odd white space, a special token's name, a long text.
TEXTS = {
    7: "Plain words, it's 3 o'clock.\n\n  Next\tline  ", 2: None, 9: "", 4: "a<|endoftext|>b ½ ² \x1c!\x85 end",
    -1: "　Tokyo 東京 naïve café \U0001f600\U0001f600", 12: "word soup " * 40_000,
}


def _expected(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return found


def test_files_give_every_document_back(spark):
    rows = [(k, v, "x", None) for k, v in TEXTS.items()] + [(7, TEXTS[7], None, None), (None, "no id", None, None)]
    path = fresh_folder(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, shard_tokens=20)
    assert spark.read.parquet(path).count() > 3
    want = _expected(rows)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_documents(spark, path).orderBy("start").collect()]
    assert got == want
    token = want[-1][3][3]
    places = {(r.doc_id, r.position) for r in find_token(spark, path, token).collect()}
    assert places == {(d, i) for d, _, _, ids in want for i, t in enumerate(ids) if t == token}


def test_no_documents(spark):
    path = fresh_folder(spark, "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert read_documents(spark, path).collect() == []


def test_wavelet_matrix_answers_like_the_list():
    ids = (np.random.default_rng(1).zipf(1.3, 100_000) % 50_000).astype("<u4")
    lengths = np.array([1, 99_990, 9])
    file = TokenFile(pack_shard(np.array([5, 0, 9]), np.array([True, False, True]), lengths, ids))
    assert (file.all_tokens() == ids).all() and file.known.tolist() == [True, False, True]
    for token in (0, 1, 2, 77, 49_999, 70_000):
        assert (file.places(token) == np.flatnonzero(ids == token)).all()
        assert file.count(token) == (ids == token).sum() and file.count(token, 500, 40_000) == (ids[500:40_000] == token).sum()
    assert [file.token(i) for i in (0, 32_767, 32_768, 99_999)] == ids[[0, 32_767, 32_768, 99_999]].tolist()

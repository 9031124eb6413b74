"""The text and vector operators against brute-force versions, on small
tables with odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from periodmart.llm import importance, licenses, line_dedup, mixing, packing, rules, simhash, substring_dedup, suffixes, vectors, warc
from periodmart.llm.components import components

SCHEMA = "doc_id long, text string, source string, size string, row string"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    passage = words(99, 150)
    return [
        (1, words(1, 300), "b"), (2, words(1, 300), "b"), (3, words(2, 40) + passage + words(3, 40), None),
        (4, passage + "\n" + words(4, 90), "a"), (5, None, "a"), (6, "", "ü"), (7, "ab " * 700, "ü"),
        (None, words(5, 30), "b"), (8, words(6, 5000), "a"), (9, "two words", None), (9, "two words", None),
        (10, words(1, 299) + " changed", "b"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).coalesce(2).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_suffix_array_is_sorted():
    draw = random.Random(1)
    for size in (1, 2, 30, 500):
        data = bytes(draw.choices(b"aab", k=size))
        assert suffixes.suffix_array(data, size).tolist() == sorted(range(size), key=lambda i: data[i:])


@pytest.mark.parametrize("most_passages", [5000, 0])
def test_substring_dedup(docs, rows, empty, monkeypatch, most_passages):
    monkeypatch.setattr(substring_dedup, "MOST_PASSAGES", most_passages)
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    want = Counter()
    for doc_id, text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                covered[i : i + 400] = True
        runs = int((np.diff(covered.astype(int), prepend=0) > 0).sum())
        left = np.frombuffer(text, np.uint8)[~covered].tobytes()
        want[(doc_id, len(text), int(covered.sum()), runs, hashlib.sha256(left).hexdigest())] += 1
    found = substring_dedup.substring_dedup(docs, 400)
    assert Counter((r[0], r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in found.collect()) == want
    assert substring_dedup.substring_dedup(empty, 400).count() == 0


def slow_fingerprint(text: str | None) -> int:
    own = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(len(own) - 2)] or [" ".join(own)] * bool(own)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(docs, rows, empty):
    found = simhash.near_duplicates(docs).withColumn("hex", simhash.hexadecimal(F.col("fingerprint"))).collect()
    assert Counter((r.doc_id, int(r.hex, 16)) for r in found) == Counter((r[0], slow_fingerprint(r[1])) for r in rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[1] == groups[2] == 1 and groups[5] == groups[6] == 5
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found})


def test_bucket_search_joins_all_close_fingerprints():
    draw = np.random.default_rng(3)
    centres = draw.integers(1 << 62, size=20, dtype=np.uint64)
    near = centres[draw.integers(20, size=600)] ^ (np.uint64(1) << draw.integers(12, size=600).astype(np.uint64))
    prints = np.unique(np.concatenate([near, near ^ (np.uint64(1) << draw.integers(20, size=600).astype(np.uint64))]))
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    want = simhash.united(np.arange(len(prints)), a, b)
    x, y = simhash.bucket_links(np.zeros(len(prints), int), prints, 2)
    got = simhash.united(np.arange(len(prints)), np.searchsorted(prints, x), np.searchsorted(prints, y))
    assert (got == want).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).select("node", "root").collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 150)}


def test_packing_places_each_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r[0]: np.array([*whole.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    found = packing.pack(docs).collect()
    assert sum(r.length for r in found) == sum(len(ids[r[0]]) for r in rows)
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert max(ends.values()) <= 2048
    steps, last = Counter(), {}
    for context, step, _ in {(r.context, r.step, r.sequence_id) for r in packing.pack(docs, step_tokens=4096).collect()}:
        steps[context, step] += context
        last[context] = max(step, last.get(context, 0))
    assert all(n == 4096 or step == last[context] for (context, step), n in steps.items())
    assert packing.pack(empty).count() == 0


def test_mix_meets_targets(spark, empty):
    draw = random.Random(4)
    many = spark.createDataFrame([(i, words(i, draw.randint(5, 60)), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    found = mixing.copies(many).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(t <= 2 * size[s] + 1e-6 and abs(taken[s] - t) < 0.05 * t for s, t in target.items())
    for source in "abc":
        words_of, rate = size[source], target[source] / size[source]
        held = [r for r in found if r.source == source]
        assert {r.copies for r in held} <= {int(rate), int(rate) + (rate % 1 > 0)}
        assert all(r.source_size == words_of for r in held)
        # The probability of a further copy is the rate's fraction.
        assert abs(np.mean([r.copies - int(rate) for r in held]) - rate % 1) < 0.1
    assert mixing.mix(many).count() == sum(r.copies for r in found)
    odd = many.select("doc_id", "text", F.when(F.col("source") != "c", F.col("source")).alias("source"))
    assert {(r.source, r.copies) for r in mixing.copies(odd).collect()} >= {(None, 1), (None, 2)}
    assert mixing.copies(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_rules_count_like_brute_force(docs, rows, empty):
    for r in rules.judge(docs).collect():
        texts = [x[1] for x in rows if x[0] == r.doc_id]
        own = split(texts[0])
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {i + j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    assert rules.clean(b"A good line.\nHome | About | News | More\nGo!! NOW!! BUY!!")[0] == b"A good line."
    assert rules.judge(empty).count() == 0


def test_line_dedup_keeps_the_first_copy(spark, docs, empty):
    block = [words(i, 12) for i in range(40)]
    texts = [(1, "\n".join(block)), (2, "\n".join(["new first line", *block])), (3, words(70, 9) + "\n" + words(71, 9)), (4, None)]
    found = {r.id: r for r in line_dedup.line_dedup(spark.createDataFrame(texts, "doc_id long, text string")).select(F.col("row.doc_id").alias("id"), "kept_text", "n_removed").collect()}
    assert found[1].kept_text == texts[0][1] and found[3].kept_text == texts[2][1] and found[4].kept_text is None
    assert found[2].n_removed > 0 and len(found[2].kept_text) < 0.5 * len(texts[1][1])
    joined = docs.select("text", F.array_join(line_dedup.chunks(F.col("text")), "\n").alias("again"))
    assert joined.where("not (text <=> again)").count() == 0
    plan = line_dedup.line_dedup(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert line_dedup.line_dedup(empty).count() == 0


def test_classifier_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    tables = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels")]
    kept = {r[0] for r in importance.resample(*tables).select("row.doc_id").collect()}
    labels = tables[1].collect()
    good, bad = ([r.doc_id in kept for r in labels if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.15
    assert importance.resample(tables[0].limit(0), tables[1]).count() == 0


def test_sampling_weights_are_log_odds():
    draw = np.random.default_rng(5)
    scores = draw.normal(size=40_000)
    good = draw.random(40_000) < 1 / (1 + np.exp(-3 * scores))
    assert abs(importance.log_odds_scale(scores.tolist(), good.tolist()) - 3) < 0.2
    assert importance.log_odds_scale([], []) == importance.log_odds_scale([1.0], [True]) == 1.0
    assert 0 < importance.log_odds_scale([0.0, 1.0], [False, True]) < 100
    assert importance.log_odds_scale([1.0, 1.0], [False, True]) < 1e-6


def test_fit_of_many_lists_takes_little_memory():
    sample = np.random.default_rng(4).normal(size=(20_000, 16))
    tracemalloc.start()
    index = vectors.Index.fit(sample, 300, float(np.linalg.norm(sample, axis=1).max()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.centroids) == 300 and index.ratio > 1
    assert peak < 50 * sample.nbytes


@pytest.mark.parametrize("block_bytes", [vectors.BLOCK_BYTES, 1 << 17])
def test_vector_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block_bytes)
    points = np.random.default_rng(1).normal(size=(9000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").cache()
    found = vectors.nearest_neighbours(table, table.where("vec_id % 200 = 0")).collect()
    scores = points[::200] @ points.T
    scores[np.arange(45), np.arange(0, 9000, 200)] = -np.inf
    want = {(q * 200, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found) == len(want) and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    few = table.where("vec_id < 5")
    assert vectors.nearest_neighbours(few, few).count() == 20
    assert vectors.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_crawl_derivatives(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>One<b>two</b></p><script>x</script><p>three</p></body></html>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(block)}"
    records = [(f"{head}\r\n\r\n{block}\r\n\r\n".encode(),), (None,), (b"",), (b"WARC/1.1\r\nWARC-Type: request\r\n\r\n",)]
    found = {r.warc_type: r for r in warc.derive(spark.createDataFrame(records, "record binary")).collect()}
    assert set(found) == {"metadata", "conversion"}
    assert found["conversion"].content == "Onetwo\nthree" and "title: A & B" in found["metadata"].content
    assert all(r.refers_to == "<urn:uuid:1>" and r.source_headers.startswith("HTTP/1.1 200") for r in found.values())
    again = warc.headers(found["conversion"].record.encode().partition(b"\r\n\r\n")[0])
    assert again["warc-concurrent-to"] == found["metadata"].record_id


def test_pages_with_broken_tags_take_linear_time():
    start = time.process_time()
    for part in ("<svg>", "<!--", "<title>", "<a ", "</svg", "<script>x", "<"):
        page = part * (1_000_000 // len(part))
        warc.plain_text(page)
        warc.page_title(page)
    assert time.process_time() - start < 20
    assert warc.plain_text("a<p>b<!-- c --> d<ScRipt>x</script >e<br/>f < g &amp; <b") == "a\nb d e\nf < g & <b"
    assert warc.plain_text("x &#" + "9" * 5000 + "; <!-- open") == "x \ufffd"


def test_coded_bodies_are_decoded():
    page = b"<p>hello world</p>" * 20_000
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(page[i : i + 700]), page[i : i + 700]) for i in range(0, len(page), 700)) + b"0\r\n\r\n"
    coded = lambda body, coding: warc.content_of(body, {"content-encoding": coding})
    assert warc.content_of(chunked, {"transfer-encoding": "chunked"}) == page
    assert coded(gzip.compress(page) * 2, "gzip") == page * 2
    assert coded(zlib.compress(page), "deflate") == coded(zlib.compress(page)[2:-4], "deflate") == page
    assert coded(page, "gzip") == coded(page, "br") == page and coded(b"\0\1", "br") == b""
    noise = random.Random(7).randbytes(300_000)
    damaged = coded(gzip.compress(noise)[:200_000] + b"\xff" * 1000, "gzip")
    assert damaged and noise.startswith(damaged[:100_000])


def test_nearest_licence_file_is_inherited(spark):
    files = [
        (1, "r/LICENSE", "Released under the MIT License."), (2, "r/a/x.py", "code"), (3, "r/a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (4, "r/a/b/c/y.py", None), (5, "s/z.py", "no notice"), (6, "r/a/w.py", "# Licensed under CC BY-NC 4.0.\ncode"), (7, None, "code"),
    ]
    found = {r.file_id: (r.license, r.found_in) for r in licenses.scan(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "file"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "file"), 4: ("Apache-2.0", "directory"),
        5: (None, None), 6: ("CC-BY-NC-4.0", "file"), 7: (None, None),
    }


def test_whole_notices_are_recognised():
    matcher = licenses.Matcher(licenses.NOTICES, 1000, {b"the": 900, b"of": 800, b"license": 50})
    commented = lambda text, mark: "\n".join(mark + " " + " ".join(text.split()[i : i + 9]) for i in range(0, len(text.split()), 9))
    notice = lambda name, at: [text for license, text in licenses.NOTICES if license == name][at]
    found = lambda text: (matcher.best(text.encode()) or (None,))[0]
    # Made-up files that carry real notices in the layouts in which they occur.
    assert found("// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\nint x;") == "GPL-2.0-only WITH Linux-syscall-note"
    assert found("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */") == "(MIT OR Apache-2.0)"
    assert found("MIT License\n\nCopyright (c) 2020 A. Person\n\n" + notice("MIT", 3)) == "MIT"
    bsd = "Copyright (c) 2011, Some Company\nAll rights reserved.\n\n"
    owned = notice("BSD-3-Clause", 0).replace("the copyright holder nor", "Some Company nor")
    assert found(bsd + owned.replace("met: ", "met:\n\n* ")) == "BSD-3-Clause"
    assert found(bsd + notice("BSD-2-Clause", 0)) == "BSD-2-Clause"
    header = notice("GPL-3.0-or-later", 0)
    assert found("#!/usr/bin/env python\n# Copyright 2015 A. Person\n#\n" + commented(header, "#") + "\nimport os") == "GPL-3.0-or-later"
    rest = " The licenses for most software are designed to take away your freedom to share and change it." * 30
    assert found(notice("GPL-3.0", 1) + rest + "\nHow to apply these terms\n" + header) == "GPL-3.0"
    assert found("/*\n" + commented(notice("MPL-2.0", 1), " *") + "\n */") == "MPL-2.0"
    assert found(commented(notice("Apache-2.0", 1), "//")) == "Apache-2.0"
    assert found(notice("LGPL-2.1-or-later", 0)) == "LGPL-2.1-or-later"
    for text in ("She renewed her driving license in May.", "Released under the Artistic License.", "Copyright law of 1976", "license " * 500):
        assert found(text) is None


def test_licences_of_repeated_and_missing_rows(spark):
    schema = "file_id long, path string, text string, license string"
    files = spark.createDataFrame([(1, "a/LICENSE", "Released under the MIT License.", "x")] * 2 + [(2, "a/b", None, "y")], schema)
    assert sorted((r.file_id, r.license) for r in licenses.scan(files).collect()) == [(1, "MIT"), (1, "MIT"), (2, "MIT")]
    assert licenses.scan(files.limit(0)).count() == 0

"""Deduplication, decontamination, packing, search and licences against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from nutrilake.llm.decontamination import find_benchmark_items
from nutrilake.llm.license_scan import nearest_templates, scan_licenses
from nutrilake.llm.packing import pack_sequences
from nutrilake.llm.simhash import fingerprint
from nutrilake.llm.simhash_dedup import group_near_duplicates, near_fingerprints, segment_balls
from nutrilake.llm.substring_dedup import remove_repeats
from nutrilake.llm.token_counts import count_tokens
from nutrilake.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string"


def words(draw: random.Random, count: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(draw.choices(letters, k=3)) for _ in range(count)]


def test_repeats_match_brute_force(spark):
    draw, window = random.Random(5), 8
    shared = words(draw, 30)
    texts = [None, "", "a b", "ha " * 50, "ha " * 9, " ".join(shared), " ".join(shared)]
    for _ in range(60):
        start = draw.randrange(20)
        texts.append(" ".join(words(draw, draw.randrange(20)) + shared[start:start + draw.randrange(14)] + words(draw, 5, "ab")))
    seen = Counter(tuple(w[i:i + window]) for t in texts for w in [(t or "").split()] for i in range(len(w) - window + 1))
    want = {}
    for n, text in enumerate(texts):
        w = (text or "").split()
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        want[n] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], DOCS + ", repeats int")
    assert {r.doc_id: tuple(r.repeats) for r in remove_repeats(docs, window).collect()} == want
    assert remove_repeats(docs.limit(0), window).count() == 0


def test_repeats_are_found_in_rows_without_id(spark):
    passage, (a, b, c, d) = " ".join(words(random.Random(6), 14)), "abcd"
    big = 2**60 + 1
    rows = [(None, f"{a} {passage} {a}"), (0, f"{b} {passage[:-4]} {b}"), (big, f"{c} {passage[4:]} {c}"), (None, d), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, DOCS).coalesce(1), 8).collect()
    assert Counter((r.doc_id, r.repeats.kept) for r in found) == Counter([(None, "a a"), (0, "b b"), (big, "c c"), (None, "d"), (None, "")])


def test_near_fingerprints_match_brute_force(spark):
    draw = random.Random(7)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(4):
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for segments in (2, 3, 4):
        assert {tuple(r) for r in near_fingerprints(rows, 4, segments).collect()} == want
        assert sum(width for _, width, _ in segment_balls(4, segments)) == 64


def test_near_duplicate_groups(spark):
    text = " ".join(words(random.Random(1), 300))
    rows = [(9, text), (4, text.upper()), (7, text + " end"), (5, "other words here"), (2, None), (3, " "), (None, text)]
    got = {r.doc_id: r.component_id for r in group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {9: 4, 4: 4, 7: 4, 5: 5, 2: 2, 3: 2}
    assert fingerprint(None, 4) == 0 and fingerprint("a b", 4) == fingerprint("A\tb", 4) != 0


def test_benchmark_items_within_their_edit_budget(spark):
    draw = random.Random(2)
    items = [" ".join(words(draw, 30)) for _ in range(5)]
    changed = items[0].replace(items[0][40:43], "x")
    rows = [(1, f"before {items[1].upper()}\n after"), (2, changed), (3, items[2][:90]), (4, None), (5, ""), (6, items[3] + " " + items[4])]
    got = find_benchmark_items(spark.createDataFrame(rows, DOCS),
                               spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (2, 0), (6, 3), (6, 4)}
    assert {r.edits > 0 for r in got.where("doc_id = 2").collect()} == {True}


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` that is most like it."""
    row = [0] * (len(text) + 1)
    for n, letter in enumerate(item, 1):
        last, row = row, [n]
        for at, other in enumerate(text, 1):
            row.append(min(last[at - 1] + (letter != other), last[at] + 1, row[-1] + 1))
    return min(row)


def test_edited_benchmark_items_match_brute_force(spark):
    draw = random.Random(3)
    items = [" ".join(words(draw, count)) for count in (3, 5, 10, 21, 24, 40)]
    rows = [(0, "so " + items[4].replace(items[4][40:45], "vwxyz") + " on")]
    for n in range(1, 150):
        text = list(draw.choice(items))
        for _ in range(draw.randrange(len(text) // 7 + 1)):
            at = draw.randrange(len(text))
            text[at:at + draw.randrange(2)] = draw.choice(["", "v", "w"])
        rows.append((n, draw.choice(["", "xyz "]) + "".join(text)))
    want = {(doc, item, edits) for doc, text in rows for item, passage in enumerate(items)
            if (edits := fewest_edits(passage, " ".join(text.split()))) <= len(passage) // 10}
    got = find_benchmark_items(spark.createDataFrame(rows, DOCS), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert (0, 4, 5) in want and {tuple(r) for r in got.collect()} == want


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(4)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [(n, " ".join(words(draw, draw.randrange(60)))) for n in range(200)] + [(900, None), (901, "a <|endoftext|> b")]
    placed = pack_sequences(spark.createDataFrame(rows, DOCS).coalesce(1), folder, 64).toPandas()
    for doc, text in rows:
        ids = b"".join(placed[placed.doc_id == doc].sort_values("piece").ids.map(bytes))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64
    assert placed.sequence_id.nunique() <= 1.03 * placed.length.sum() / 64 + 1


def test_nearest_vectors_recall_and_odd_rows(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 16)).astype(np.float32)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(7000, None), (7001, [0.0] * 16), (7002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, table.where("vec_id % 100 = 0"), 5).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query, found in got.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(found.vec_id))
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 300
    few = table.where("vec_id IN (0, 3, 7000)")
    assert [tuple(r)[:3] for r in nearest_vectors(few, few, 5).orderBy("query_id").collect()] == [(0, 1, 3), (3, 1, 0)]
    assert nearest_vectors(table.limit(0), table, 5).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License"), ("a/b/c/x.py", "code"), ("a/b/y.py", None),
             ("a/d/COPYING", "Licensed under the Apache License, Version 2.0"), ("a/d/e/z.py", "code"),
             ("a/d/own.py", "code\n# Licensed under CC BY-NC 4.0\ncode"), ("other.py", "no licence is named here at all"), (None, "x")]
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("MIT", "a/LICENSE"),
                     "a/d/COPYING": ("Apache-2.0", "a/d/COPYING"), "a/d/e/z.py": ("Apache-2.0", "a/d/COPYING"),
                     "a/d/own.py": ("CC-BY-NC-4.0", "a/d/own.py"), "other.py": (None, None)}


def test_licences_are_told_from_their_neighbours(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted:\n"
           "1. Redistributions of source code must retain this notice.\n2. Redistributions in binary form must reproduce it.\n")
    want = {
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "Licensed under CC0 1.0": "CC0-1.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "Licensed under GPLv3": "GPL-3.0",
        "# under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2": "GPL-2.0",
        "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Licensed under the Mozilla Public License, version 2.0": "MPL-2.0", "Released under the ISC License": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Copyright 2020 A. Writer. Released under the MIT License": "MIT",
        bsd + "This software is provided as is.": "BSD-2-Clause",
        bsd + "3. Its name may not be used to endorse or promote products.\nThis software is provided as is.": "BSD-3-Clause",
        "Licensed under the Apache License, Version 1.1": None, "Licensed under the Mozilla Public License, version 1.1": None,
        "Released under the Example License": None, "Licensed under the GNU General Public License": None}
    files = spark.createDataFrame([(text, text) for text in want], "path string, text string")
    files = files.selectExpr("concat(md5(path), '/LICENSE') AS path", "text")
    found = files.join(scan_licenses(files), "path").collect()
    assert {r.text: r.license for r in found} == want


def test_nearest_licence_text_matches_plain_cosines(spark):
    templates = [("A", "red apple pie"), ("B", "red apple cake with 2 eggs"), (None, "red apple"), ("C", "green pear pie pie")]
    passages = ["a red apple pie", "red apple", "cake with 2 eggs", "cake with 3 eggs", "pie", "pear pie pear pie", "nothing alike", ""]

    def counted(text):
        found = text.split()
        return Counter([w for w in found if not w.isdigit()] + [f"{a} {b}" for a, b in zip(found, found[1:])])

    uses = Counter(term for _, text in templates for term in counted(text))

    def vector(text):
        return {t: (1 + math.log(n)) * (math.log(5 / (1 + uses[t])) + 1 if t in uses else 1) for t, n in counted(text).items()}

    def cosine(a, b):
        size = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(t, 0) for t, x in a.items()) / size if size else 0

    want = {}
    for text in passages:
        score, name = max((cosine(vector(text), vector(other)), name or "") for name, other in templates)
        if name and score >= 0.3:
            want[text] = (name, round(score, 9))
    rows = spark.createDataFrame([(text, text) for text in passages], "passage string, text string")
    got = nearest_templates(rows, spark.createDataFrame(templates, "license string, text string"), 0.3).collect()
    assert {r.passage: (r.license, round(r.score, 9)) for r in got} == want and len(want) >= 4


def test_licences_in_odd_files_and_long_notices(spark):
    conditions = "\n".join(f"# {n}. This condition of the licence stands on a line of its own, as do many others." for n in range(60))
    ending = "\n\n# SPDX-License-Identifier: EPL-2.0\n\ncode"
    files = [("x/LICENSE", "MIT License\n\nCopyright 2020"), ("x/a", None), ("x/a", "code"), ("x/b", ""), ("x/c", conditions + ending),
             ("y", "copyright " * 200_000), ("z/COPYING", "GNU GENERAL PUBLIC LICENSE\r\n Version 3, 29 June 2007\r\n\r\nPreamble"),
             ("z/d", "code"), ("v", "# Licensed under the GNU General Public License, version 7"), ("w", "SPDX-License-Identifier: LGPL-2.1-or-later")]
    table = spark.createDataFrame([(*row, 1.0) for row in files], "path string, text string, license double")
    found = sorted((r.path, r.license) for r in scan_licenses(table).collect())
    assert found == [("v", None), ("w", "LGPL-2.1"), ("x/LICENSE", "MIT"), ("x/a", "MIT"), ("x/b", "MIT"), ("x/c", "EPL-2.0"), ("y", None),
                     ("z/COPYING", "GPL-3.0"), ("z/d", "GPL-3.0")]
    assert scan_licenses(table.limit(0)).count() == 0


def test_benchmark_items_in_monotonous_and_short_texts(spark):
    dashes = "-" * 1_000_000
    items = [(1, "-" * 2000), (2, "42"), (3, "what is the capital of france"), (4, " "), (5, None)]
    rows = [(1, dashes), (2, " 42\n"), (3, "4242 42 of them"), (4, "What is the  capital of france? Paris"), (5, ""), (6, None)]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (2, 2, 0), (4, 3, 0)]


def test_packing_of_very_long_white_space(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_500_000 + "b <|endoftext|>\n"
    placed = pack_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), folder, 1024).toPandas()
    ids = np.frombuffer(b"".join(placed.sort_values("piece")["ids"]), dtype="<u4").tolist()
    assert ids == [*Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 2]


def test_fingerprints_and_groups_match_their_definition(spark):
    draw = random.Random(8)
    base = words(draw, 400)
    texts = {0: None, 1: "A b", 2: "a\tB ", 3: "é É x y z", 4: " "}
    for n in range(5, 60):
        text = list(base) if n % 3 else words(draw, draw.randrange(1, 9))
        for _ in range(draw.randrange(12)):
            text[draw.randrange(len(text))] = "new"
        texts[n] = " ".join(text)

    def bits(text):
        found = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        hashes = [xxh64_intdigest(" ".join(found[i:i + 4]).encode(), 42) for i in range(max(len(found) - 3, 1))] if found else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {n: bits(text) for n, text in texts.items()}
    group = {n: n for n in prints}
    for _ in prints:                          # smallest ids spread along the links
        group = {n: min(group[m] for m in prints if (prints[n] ^ prints[m]).bit_count() <= 4) for n in prints}
    rows = spark.createDataFrame(list(texts.items()), DOCS)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in group_near_duplicates(rows).collect()}
    assert got == {n: (prints[n], group[n]) for n in prints} and 5 < len(set(group.values())) < 50


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    folder = os.environ["TOKENIZER_DIR"]
    assert group_near_duplicates(docs).count() == 0
    assert pack_sequences(docs, folder, 64).count() == 0
    assert count_tokens(docs, f"{folder}/piece_bpe_32k.model").count() == 0
    assert find_benchmark_items(docs, spark.createDataFrame([(1, "an item of some length")], "item_id long, text string")).count() == 0

"""URL rules looked up in a sorted array of digests.

Every rule's text, host and path, is stored under its 64-bit hash in one array sorted by hash. The
array is a file that each machine fetches once and maps into memory, so its worker processes share
it and read only the parts they touch. A URL asks for every rule that could fit it, its host and
the hosts above, each with the beginnings of its path, by one binary search for a whole batch;
the stored text confirms each hit, so that colliding hashes never pass for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nutrilake.llm.lineage import shared_folder

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPLIT_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FILE_RULES = 4_000_000             # rules in one file; more rules make more files


class DigestArray:
    """A file of rules: their number, then hashes in ascending order, ends of texts, verdicts and texts."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count = int(data[:8].view("<i8")[0])
        self.keys = data[8:8 + 8 * count].view("<u8")
        self.ends = data[8 + 8 * count:8 + 16 * count].view("<i8")
        self.blocks = data[8 + 16 * count:8 + 17 * count]
        self.text = data[8 + 17 * count:]
        self.path_lengths = sorted({len(self.rule(i).partition(b"/")[2]) + 1 for i in range(count)})

    @staticmethod
    def content(rules: dict[bytes, bool]) -> bytes:
        """The file for ``rules``: whether each text blocks."""
        rows = sorted((xxh64_intdigest(text), text, blocks) for text, blocks in rules.items())
        keys, texts, blocks = zip(*rows) if rows else ((), (), ())
        return b"".join((np.array([len(rows)], dtype="<i8").tobytes(), np.array(keys, dtype="<u8").tobytes(),
                         np.cumsum([len(text) for text in texts], dtype="<i8").tobytes(),
                         np.array(blocks, dtype=np.uint8).tobytes(), *texts))

    def rule(self, i: int) -> bytes:
        return self.text[self.ends[i - 1] if i else 0:self.ends[i]].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """Place of each text in the array, -1 where it is absent."""
        asked = np.fromiter(map(xxh64_intdigest, texts), dtype=np.uint64, count=len(texts))
        place = np.searchsorted(self.keys, asked)
        found = np.full(len(texts), -1)
        for i in np.flatnonzero(self.keys[np.minimum(place, len(self.keys) - 1)] == asked):
            at = place[i]
            while at < len(self.keys) and self.keys[at] == asked[i]:
                if self.rule(at) == texts[i]:
                    found[i] = at
                    break
                at += 1
        return found


@lru_cache(maxsize=16)
def opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def candidates(host: str, path: str, lengths: list[int]) -> list[bytes]:
    """Texts of all rules that fit a URL: its host and those above it, with the beginnings of its path."""
    labels, path = host.encode().split(b"."), path.encode()
    starts = [path[:length] for length in lengths if length <= len(path)]
    return [b".".join(labels[i:]) + start for i in range(len(labels)) for start in starts]


def share_rules(spark: SparkSession, rules: DataFrame) -> list[str]:
    """Write ``rules`` as digest arrays to the shared folder and have every machine fetch them; their names."""
    texts = (rules.where("path LIKE '/%' AND host IS NOT NULL")
             .groupBy(F.concat(F.translate("host", UPPER, LOWER), "path").alias("text"))
             .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks")))
    files = texts.count() // FILE_RULES + 1
    jvm, names = spark.sparkContext._jvm, []
    for number in range(files):                       # a bounded number of rules at a time
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(files)) == number).toPandas()
        if part.empty:
            continue
        name = f"rules-{uuid4().hex}.bin"
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(shared_folder(spark), name))
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(DigestArray.content(dict(zip(part["text"].map(str.encode), part["blocks"])))))
        out.close()
        spark.sparkContext.addFile(path.toString())
        names.append(name)
    return names


def filter_urls(pages: DataFrame, rules: DataFrame, *, url_column: str = "url") -> DataFrame:
    """``pages`` with ``url_filter``: ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``, ``allow`` or ``block``; of
    two rules with the same host and path the blocking one counts, and rules with a null are left
    out. A rule fits its host and all hosts below it if the URL's path starts with the rule's. The
    longest rule that fits decides, of equally long ones the one with the longer host; a URL that no
    rule lists is allowed and has a null ``rule``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; the path goes on from there up to ``?``, ``#`` or the end. A null URL and one without ``://``
    have an empty host and path. An earlier column ``url_filter`` is replaced.
    """
    names = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        arrays = [opened(name) for name in names]
        for hosts, paths in batches:
            best = [(0, 0, None, ALLOW)] * len(hosts)
            for array in arrays:
                asked = [candidates(host, path, array.path_lengths) for host, path in zip(hosts, paths)]
                row = np.repeat(np.arange(len(asked)), [len(texts) for texts in asked])
                texts = [text for of_row in asked for text in of_row]
                found = array.find(texts)
                for i in np.flatnonzero(found >= 0):
                    rule = (len(texts[i]), texts[i].index(b"/"), texts[i].decode(), BLOCK if array.blocks[found[i]] else ALLOW)
                    best[row[i]] = max(best[row[i]], rule, key=lambda known: known[:2])
            yield pd.DataFrame([rule[2:] for rule in best], columns=["rule", "verdict"])

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url_column), SPLIT_URL, group), F.lit(""))

    host, path = F.translate(part(1), UPPER, LOWER), part(2)
    judged = judge(host, path)
    found = F.struct(host.alias("host"), path.alias("path"), judged["rule"].alias("rule"), judged["verdict"].alias("verdict"))
    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c != "url_filter"], found.alias("url_filter"))

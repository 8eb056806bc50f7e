"""Find secrets in texts, and tell live-looking credentials from widely copied examples.

Three kinds of secret are known by their form: assignments to names such as
``password``, cloud access keys and long hexadecimal strings.  Other random-looking
strings become secrets by who has them: their hashes are counted over the whole
corpus by distinct repositories and owners.  A value that many owners
have comes from a manual or a shared template; one that only a single owner has
looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlcraft.session import materialize
from etlcraft.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "owned"]
#: A value that more owners have is a copied example.
MAX_OWNERS = 1

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OTHER = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_LIVE_BITS = 3.0

_FOUND = "array<struct<kind: int, start: long, stop: long, value: binary, live: boolean>>"


def looks_random(value: str) -> bool:
    """Whether a string could be a generated credential: letters and digits mixed, few of them repeated."""
    digits = sum(c.isdigit() for c in value)
    if digits < 2 or not any(c.isalpha() for c in value):
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= _LIVE_BITS


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the secrets known by their form, in order; positions count code points."""
    spans = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidate_spans(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Other random-looking strings, outside the ``known`` spans."""
    spans, at, reach = [], 0, 0  # reach: the furthest end of the known spans that start before the match ends
    for m in _OTHER.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start() and looks_random(m[0]):
            spans.append((m.start(), 3, m.end(), m[0]))
    return spans


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the spans found to each row: their listing, and those to look up by hash of the value."""
    for batch in batches:
        listings, found = [], []
        for text in batch.column("text").to_pylist():
            known = known_spans(text or "")
            listings.append(",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in known))
            found.append([{"kind": kind, "start": start, "stop": end, "value": hashlib.md5(value.encode("utf-8")).digest(), "live": looks_random(value)}
                          for start, kind, end, value in known + candidate_spans(text or "", known)])
        entry = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("stop", pa.int64()), ("value", pa.binary()), ("live", pa.bool_())])
        rest = {name: batch.column(name) for name in ("doc_id", "repository", "owner")}
        yield pa.record_batch({**rest, "known": pa.array(listings, pa.string()), "found": pa.array(found, pa.list_(entry))})


def secret_spans(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """The secrets of every document.

    ``docs`` has doc_id, text and the columns that name a document's
    ``repository`` and ``owner``.  Returns per row of ``docs``: doc_id; n_assign,
    n_access and n_hex, how many secrets of each known form it holds;
    base_sha256, a digest of their listing; spans, the listing
    (``kind:start:end``, comma-joined) with the credentials added that only
    ownership gives away, as kind ``owned``; n_live, how many of all spans hold
    a random-looking value that at most ``max_owners`` owners have; n_copied,
    how many hold one that more owners have; and max_repositories, in how many
    repositories its most copied value lies (0 without spans).

    A null text counts as empty.  Null repositories are one repository and
    null owners one owner.  Repeated rows are answered one by one.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    scanned = named.mapInArrow(_scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, repository string, owner string, known string, found {_FOUND}")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    values = scanned.select("row", "repository", "owner", F.explode("found").alias("s")).select("row", "repository", "owner", "s.*")
    # a value's repeats in one place merge before the shuffle, however often it was copied
    spread = values.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    specific = F.col("owners") <= max_owners
    judged = (values.join(spread, "value").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when((F.col("kind") < 3) | specific, F.struct("start", "kind", "stop")))).alias("listed"),
        F.count_if(specific & F.col("live")).alias("n_live"), F.count_if(~specific).alias("n_copied"), F.max("repositories").alias("max_repositories")))
    names = F.array(*[F.lit(k) for k in KINDS])
    listing = F.array_join(F.transform("listed", lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")

    def known(kind: int) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def result(rows: DataFrame, spans: F.Column, *more: F.Column) -> DataFrame:
        return rows.select("doc_id", known(0).alias("n_assign"), known(1).alias("n_access"), known(2).alias("n_hex"),
                           F.sha2(F.col("known").cast("binary"), 256).alias("base_sha256"), spans.alias("spans"), *more)

    some = F.size("found") > 0  # most documents hold nothing and need no shuffle
    zeros = [F.lit(0).cast("long").alias(name) for name in ("n_live", "n_copied", "max_repositories")]
    return (result(scanned.filter(some).join(judged, "row"), listing, "n_live", "n_copied", "max_repositories")
            .unionByName(result(scanned.filter(~some), F.lit(""), *zeros)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of ``documents``: each document is a repository, each source an owner."""
    return secret_spans(read_table(spark, tables_dir, "documents"))

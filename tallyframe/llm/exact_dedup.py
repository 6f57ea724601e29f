"""Exact duplicates through cuckoo filters over the digests of live documents.

Texts are compared after each run of ASCII white space became one space. Each task keeps the
digests it has seen in a cuckoo filter. A short fingerprint says at once that a digest is new;
on a hit, the digests stored in the two candidate buckets decide. Tasks first reduce their own
rows, so a text with millions of copies reaches the final index as one row per task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import free_name
from tallyframe.session import materialize, table_path

DIGEST_BYTES = 32
# Stands for a missing id, behind all others.
NO_ID = 2**63 - 1
BUCKET_SLOTS = 4
MAX_KICKS = 200
FLUSH_ENTRIES = 500_000
FRAME_ROWS = 100_000
INDEX_SCHEMA = "digest binary, keep_id long, live long"


class CuckooIndex:
    """A cuckoo filter over SHA-256 digests, each stored with a smallest id and a count.

    A digest has a 16-bit fingerprint and two buckets that can hold it. Buckets are stretches of flat
    arrays: a slot has a fingerprint (0: free) and the number of an entry. When both buckets are full,
    an entry is moved to its other bucket; when that goes on too long, the number of buckets is doubled
    and every entry is placed anew from its stored digest. A million digests take about 70 MB.
    """

    def __init__(self, buckets: int = 1024):
        """``buckets`` must be a power of two."""
        self.digests, self.ids, self.counts = bytearray(), array("q"), array("q")
        self._empty_buckets(buckets)

    def __len__(self) -> int:
        return len(self.ids)

    def _empty_buckets(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.fingerprints = array("H", [0]) * (BUCKET_SLOTS * buckets)
        self.entries = array("I", [0]) * (BUCKET_SLOTS * buckets)

    def _digest(self, entry: int) -> bytes:
        return bytes(self.digests[DIGEST_BYTES * entry : DIGEST_BYTES * (entry + 1)])

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") & self.mask
        return fingerprint, first, self._other(first, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ ((fingerprint + 1) * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int | None:
        """The slot of a stored digest; a fingerprint that fits is checked against the digest itself."""
        fingerprint, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(BUCKET_SLOTS * bucket, BUCKET_SLOTS * (bucket + 1)):
                if self.fingerprints[slot] == fingerprint and self._digest(self.entries[slot]) == digest:
                    return slot
        return None

    def add(self, digest: bytes, doc_id: int | None, count: int = 1) -> None:
        """Count ``count`` more live documents with this digest, the smallest id being ``doc_id``."""
        doc_id = NO_ID if doc_id is None else doc_id
        slot = self._slot(digest)
        if slot is not None:
            entry = self.entries[slot]
            self.counts[entry] += count
            self.ids[entry] = min(self.ids[entry], doc_id)
            return
        self.digests += digest
        self.ids.append(doc_id)
        self.counts.append(count)
        if not self._place(len(self) - 1):
            self._grow()

    def remove(self, digest: bytes, count: int = 1) -> bool:
        """Withdraw ``count`` documents; the digest leaves the filter with its last document."""
        slot = self._slot(digest)
        if slot is None:
            return False
        entry = self.entries[slot]
        self.counts[entry] -= count
        if self.counts[entry] <= 0:
            self.fingerprints[slot] = 0
            self._drop_entry(entry)
        return True

    def _drop_entry(self, entry: int) -> None:
        """Forget an entry that no slot names; the last entry takes its number."""
        last = len(self) - 1
        if entry != last:
            digest = self._digest(last)
            self.entries[self._slot(digest)] = entry
            self.digests[DIGEST_BYTES * entry : DIGEST_BYTES * (entry + 1)] = digest
            self.ids[entry], self.counts[entry] = self.ids[last], self.counts[last]
        del self.digests[DIGEST_BYTES * last :], self.ids[last], self.counts[last]

    def _place(self, entry: int) -> bool:
        """Give an entry a slot, moving others if need be; False if no free slot was found in time."""
        fingerprint, *buckets = self._places(self._digest(entry))
        for kick in range(MAX_KICKS):
            for bucket in buckets:
                for slot in range(BUCKET_SLOTS * bucket, BUCKET_SLOTS * (bucket + 1)):
                    if not self.fingerprints[slot]:
                        self.fingerprints[slot], self.entries[slot] = fingerprint, entry
                        return True
            slot = BUCKET_SLOTS * buckets[-1] + kick % BUCKET_SLOTS
            moved = self.fingerprints[slot], self.entries[slot]
            self.fingerprints[slot], self.entries[slot] = fingerprint, entry
            fingerprint, entry = moved
            buckets = [self._other(buckets[-1], fingerprint)]
        return False

    def _grow(self) -> None:
        while True:
            self._empty_buckets(2 * (self.mask + 1))
            if all(self._place(entry) for entry in range(len(self))):
                return

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Digest, smallest id and count of all entries."""
        for entry, (doc_id, count) in enumerate(zip(self.ids, self.counts, strict=True)):
            yield self._digest(entry), None if doc_id == NO_ID else doc_id, count


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of ASCII white space as one space; null counts as empty.

    Runs that are one space already are left alone, which spares most replacements.
    """
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256))


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Entries of all digests in the batches; withdrawals (negative counts) come after the others.

    The index is emptied when it holds ``FLUSH_ENTRIES`` digests, so a digest can come out more
    than once here, each time with the documents since.
    """
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, live in zip(batch["digest"], batch["keep_id"].astype("Int64"), batch["live"], strict=True):
            index.add(bytes(digest), None if doc_id is pd.NA else int(doc_id), int(live))
        if len(index) >= FLUSH_ENTRIES:
            yield from _frames(index)
            index = CuckooIndex()
    yield from _frames(index)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The final entries of one share of the digests, after all additions and then withdrawals."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, live in zip(batch["digest"], batch["keep_id"].astype("Int64"), batch["live"], strict=True):
            if live > 0:
                index.add(bytes(digest), None if doc_id is pd.NA else int(doc_id), int(live))
            else:
                index.remove(bytes(digest), -int(live))
    yield from _frames(index)


def _frames(index: CuckooIndex) -> Iterator[pd.DataFrame]:
    items = index.items()
    while rows := list(islice(items, FRAME_ROWS)):
        yield pd.DataFrame(rows, columns=["digest", "keep_id", "live"]).astype({"keep_id": "Int64", "live": "int64"})


def index_digests(digests: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The live index ``(digest, keep_id, live)``: smallest id and number of documents per text.

    ``digests`` (``doc_id``, ``digest``) are the documents to insert into ``index``, an earlier result.
    """
    changes = _changes(digests)
    if index is not None:
        changes = changes.unionByName(index.select("digest", "keep_id", "live"))
    return _merged(changes)


def withdraw_digests(index: DataFrame, withdrawn: DataFrame, remaining: DataFrame) -> DataFrame:
    """``index`` after the documents ``withdrawn`` are deleted from it.

    ``remaining`` are all documents that stay; both have ``doc_id`` and ``digest``. A text leaves the
    index with its last document. One that lost documents is looked up in ``remaining``, so ``keep_id``
    always names a live document.
    """
    gone = _changes(withdrawn).withColumn("live", -F.col("live"))
    left = _merged(index.select("digest", "keep_id", "live").unionByName(gone))
    touched = remaining.join(withdrawn.select("digest").distinct(), "digest", "left_semi")
    smallest = touched.groupBy("digest").agg(F.struct(F.min("doc_id").alias("doc_id")).alias("smallest"))
    keep_id = F.when(F.col("smallest").isNotNull(), F.col("smallest.doc_id")).otherwise(F.col("keep_id"))
    return left.join(smallest, "digest", "left").select("digest", keep_id.alias("keep_id"), "live")


def _changes(digests: DataFrame) -> DataFrame:
    """One row per digest and task, with the number of its documents there."""
    rows = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("live"))
    return rows.mapInPandas(_reduce, INDEX_SCHEMA)


def _merged(changes: DataFrame) -> DataFrame:
    return changes.repartition("digest").sortWithinPartitions(F.desc("live")).mapInPandas(_merge, INDEX_SCHEMA)


def find_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of rows with equal texts one stays, that with the smallest ``doc_id`` (null ids last); if
    that row is repeated, one of the repeats. Null and empty texts are equal. An empty table
    gives an empty one, and other columns of ``docs`` are not read.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index = materialize(index_digests(digests), "digest-index")
    repeats = digests.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    rows = repeats.join(index, "digest").withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("n"))))
    return rows.select(
        "doc_id",
        "keep_id",
        F.col("live").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``find_duplicates`` does not keep; all columns stay.

    Null and empty texts are equal, of repeated rows one stays, and an empty table stays empty.
    """
    digest, kept_digest, keep_id = (free_name(docs, n) for n in ("digest", "kept_digest", "keep_id"))
    keepers = find_duplicates(docs).where("kept").select(F.col("doc_id").alias(keep_id), F.col("digest").alias(kept_digest))
    marked = docs.withColumn(digest, text_digest(F.col("text")))
    same = (F.col(digest) == F.col(kept_digest)) & F.col("doc_id").eqNullSafe(F.col(keep_id))
    return marked.join(keepers, same, "left_semi").dropDuplicates([digest, "doc_id"]).select(*docs.columns)


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays and how many there are."""
    return find_duplicates(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


DUPLICATE_TEXTS_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
  doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""

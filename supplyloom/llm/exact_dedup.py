"""Exact deduplication using cuckoo filters over text digests.

Texts are partitioned into buckets by their SHA-256 digest, and each bucket has a cuckoo filter of
its digests. A miss proves that a text is new. A hit is verified against the bucket's content, so
neither a false positive nor a digest collision can drop a document. A filter that overflows is
rebuilt with more capacity from the digests stored in its bucket.

``find_exact_duplicates`` and ``drop_exact_duplicates`` deduplicate a single table. ``DigestIndex``
maintains filters and content incrementally as documents are inserted and deleted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from supplyloom.functions.columns import quoted
from supplyloom.llm import cluster
from supplyloom.llm.cluster import id_as_long, text_or_empty
from supplyloom.llm.cuckoo import CuckooFilter
from supplyloom.runtime import checkpoint
from supplyloom.sources import files

BUCKET_BYTES = 32 << 20

_FILTER_SCHEMA = "bucket int, filter binary"


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and text ``digest``.

    Texts must be identical to match, and null is treated as empty. The largest id in each group is
    kept; a null id is kept only if its group has no other id. Repeated rows each count towards
    ``group_size`` and get the same result. All other columns are dropped.
    """
    digests_df = docs.select(
        id_as_long(id_col).alias("id"), _text_digest(text_col).alias("digest")
    )
    return cluster.salted_join(
        digests_df, _build_duplicate_groups(docs, id_col, text_col), "digest", "id"
    ).select(
        col("id").alias(id_col),
        "keep_id",
        col("size").alias("group_size"),
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct text, with all columns, as chosen by ``find_exact_duplicates``.

    Each row is shuffled to its bucket along with its text, so this takes one shuffle and no join.
    """
    other_cols = struct(*(quoted(name) for name in docs.columns if name != text_col))
    had_text = isnotnull(quoted(text_col))
    deduped_df = _deduplicate_contents(
        docs, id_col, text_col, others=other_cols, had_text=had_text
    )
    columns = {name: col("others")[name] for name in docs.columns}
    columns[text_col] = when(col("had_text"), col("content").cast("string"))
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the texts in a changing corpus. Each update returns a new index.

    A digest stays in the index while any member document references it. Lookups and inserts probe
    the filters for every text and compare stored content only for hits. Null texts are treated as
    empty, repeated rows count as one member, and null is a valid id.
    """

    buckets: int
    filters: DataFrame
    contents: DataFrame
    members: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int = 1024) -> "DigestIndex":
        """Create an empty index. Allow one bucket for every few million expected texts."""
        cluster.configure_session(spark)
        schemas = (
            _FILTER_SCHEMA,
            "digest binary, content binary",
            "id long, digest binary",
        )
        return cls(
            buckets, *(spark.createDataFrame([], schema).limit(0) for schema in schemas)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "DigestIndex":
        """Load a saved index from a directory."""
        cluster.configure_session(spark)
        paths = (f"{directory}/{table}" for table in ("filters", "contents", "members"))
        tables = (spark.read.parquet(files.escape_glob(path)) for path in paths)
        return cls(int(files.read_bytes(spark, f"{directory}/buckets")), *tables)

    def save(self, directory: str) -> None:
        """Write the index to a new directory, with content sorted by digest within each file."""
        self.filters.write.parquet(f"{directory}/filters")
        self.contents.sortWithinPartitions("digest").write.parquet(
            f"{directory}/contents"
        )
        self.members.write.parquet(f"{directory}/members")
        files.create(
            self.filters.sparkSession, f"{directory}/buckets", b"%d" % self.buckets
        )

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> "DigestIndex":
        """Return a new index with these documents added."""
        incoming_df = _build_content_table(docs, id_col, text_col)
        new_contents_df = checkpoint(
            incoming_df.join(self._live(incoming_df), "digest", "left_anti")
        )
        new_members_df = docs.select(
            id_as_long(id_col).alias("id"), _text_digest(text_col).alias("digest")
        )
        updated_index = replace(
            self,
            filters=self._changed_filters(new_contents_df, _insert_into_filter),
            contents=self.contents.union(new_contents_df),
            members=self.members.union(checkpoint(new_members_df)),
        )
        return updated_index._resized()

    def delete(self, ids_df: DataFrame, id_col: str = "doc_id") -> "DigestIndex":
        """Return a new index without these ids or any texts that only they referenced."""
        deleted_ids_df = checkpoint(
            ids_df.select(id_as_long(id_col).alias("leaving")).distinct()
        )
        join_condition = col("id").eqNullSafe(col("leaving"))
        remaining_df = self.members.join(deleted_ids_df, join_condition, "left_anti")
        affected_df = (
            self.members.join(deleted_ids_df, join_condition, "left_semi")
            .select("digest")
            .distinct()
        )
        orphaned_df = checkpoint(
            affected_df.join(
                remaining_df.select("digest").distinct(), "digest", "left_anti"
            )
        )
        return replace(
            self,
            filters=self._changed_filters(orphaned_df, _delete_from_filter),
            contents=self.contents.join(orphaned_df, "digest", "left_anti"),
            members=remaining_df,
        )

    def unseen(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose text is not in the index, with all their columns."""
        digest_col = cluster.unique_column_name(docs, "live")
        indexed_df = self._live(_build_content_table(docs, id_col, text_col)).toDF(
            digest_col
        )
        return docs.join(
            indexed_df, _text_digest(text_col) == col(digest_col), "left_anti"
        )

    def _live(self, query_df: DataFrame) -> DataFrame:
        """Return the digests of the queried texts that pass the filters and match stored content."""
        hits_df = checkpoint(
            self._beside_filters(query_df).applyInArrow(_probe_filter, "digest binary")
        )
        candidates_df = cluster.join_with_keys(query_df, hits_df, "digest", "semi")
        stored_df = cluster.join_with_keys(self.contents, hits_df, "digest", "semi")
        return checkpoint(
            candidates_df.join(stored_df, ["digest", "content"], "left_semi").drop(
                "content"
            )
        )

    def _changed_filters(self, digests: DataFrame, update_func) -> DataFrame:
        return checkpoint(
            self._beside_filters(digests).applyInArrow(update_func, _FILTER_SCHEMA)
        )

    def _resized(self) -> "DigestIndex":
        """Rebuild any overflowed filters from the digests stored in their buckets."""
        overflowed_df = self.filters.where(isnull("filter")).select("bucket")
        if overflowed_df.isEmpty():
            return self
        digests_df = self._bucketed(self.contents).join(
            overflowed_df, "bucket", "left_semi"
        )
        rebuilt_df = digests_df.groupBy("bucket").applyInArrow(
            _build_filter, _FILTER_SCHEMA
        )
        return replace(
            self, filters=checkpoint(self.filters.dropna().union(rebuilt_df))
        )

    def _bucketed(self, digests: DataFrame) -> DataFrame:
        return digests.select(_digest_bucket(self.buckets), "digest")

    def _beside_filters(self, digests: DataFrame):
        return (
            self._bucketed(digests)
            .groupBy("bucket")
            .cogroup(self.filters.groupBy("bucket"))
        )


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _digest_bucket(buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(buckets)).cast("int").alias("bucket")


def _build_duplicate_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return checkpoint(_deduplicate_contents(docs, id_col, text_col).drop("content"))


def _build_content_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return checkpoint(
        _deduplicate_contents(docs, id_col, text_col).select("digest", "content")
    )


def _deduplicate_contents(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Return each distinct text with its row count, its largest id and that row's ``extra_cols``."""
    total_bytes = cluster.total_text_bytes(docs, text_col)
    buckets = cluster.estimate_task_count(docs.sparkSession, total_bytes, BUCKET_BYTES)
    hashed_df = docs.select(
        _text_digest(text_col).alias("digest"),
        id_as_long(id_col).alias("keep_id"),
        *(column.alias(name) for name, column in extra_cols.items()),
        text_or_empty(text_col).cast("binary").alias("content"),
    )
    schema = hashed_df.schema.toNullable().add("size", "long")
    # Timestamps in the extra columns arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(arrow_schema.names).cast(arrow_schema)
            for batch in _deduplicate_bucket(batches)
        )

    bucketed_df = cluster.map_batches(hashed_df, _deduplicate_batch, schema).select(
        "*", _digest_bucket(buckets)
    )
    return cluster.group_round_robin(bucketed_df, "bucket").applyInArrow(
        process_bucket, schema
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deduplicate a batch before the shuffle, so a large duplicate group doesn't skew its bucket."""
    sort_indices = pc.array_sort_indices(
        batch["keep_id"], order="descending"
    ).to_numpy()
    ranked = pa.table(
        batch.select(["digest", "content"]).append_column(
            "rank", np.argsort(sort_indices)
        )
    )
    grouped = ranked.group_by(["digest", "content"], use_threads=False)
    aggregated = grouped.aggregate([("rank", "min"), ([], "count_all")]).drop_columns(
        "content"
    )
    deduped = batch.take(sort_indices[aggregated["rank_min"].to_numpy()])
    yield deduped.append_column("size", aggregated["count_all"].combine_chunks())


@dataclass(slots=True)
class _Group:
    content: bytes
    keep_id: int | None
    size: int

    def absorb(self, other: "_Group") -> None:
        if other.content != self.content:
            raise ValueError(
                f"texts {self.keep_id} and {other.keep_id} differ but share a digest"
            )
        self.keep_id = max({self.keep_id, other.keep_id} - {None}, default=None)
        self.size += other.size


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a bucket's rows through a cuckoo filter, keeping only the distinct texts in memory."""
    cuckoo, groups_by_digest = CuckooFilter(), {}
    candidate_batches = []
    index_by_digest = {}
    row_counter = count()
    for batch in batches:
        digests = batch["digest"].to_pylist()
        keys = _digests_to_keys(digests)
        seen_in_batch = np.ones(len(keys), bool)
        seen_in_batch[np.unique(keys, return_index=True)[1]] = False
        hits = cuckoo.contains(keys) | seen_in_batch
        groups = map(
            _Group,
            *(batch[name].to_pylist() for name in ("content", "keep_id", "size")),
        )
        new_rows, max_id_rows = [], {}
        for row, (digest, group, hit) in enumerate(zip(digests, groups, hits)):
            if hit and digest in groups_by_digest:
                groups_by_digest[digest].absorb(group)
            else:
                groups_by_digest[digest] = group
                new_rows.append(row)
            if groups_by_digest[digest].keep_id == group.keep_id:
                max_id_rows[digest] = row
        if not cuckoo.insert(keys[new_rows]):
            cuckoo = CuckooFilter.holding(_digests_to_keys(groups_by_digest))
        candidate_indices = pa.array(max_id_rows.values(), pa.int64())
        candidate_batches.append(
            batch.drop_columns(["content", "size"]).take(candidate_indices)
        )
        index_by_digest.update(zip(max_id_rows, row_counter))
    deduped = pa.concat_batches(candidate_batches).take(
        [index_by_digest[digest] for digest in groups_by_digest]
    )
    contents = pa.array(
        [group.content for group in groups_by_digest.values()], pa.binary()
    )
    sizes = pa.array([group.size for group in groups_by_digest.values()], pa.int64())
    yield deduped.append_column("content", contents).append_column("size", sizes)


def _digests_to_keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")


def _unpacked(digests: pa.Table, filters: pa.Table) -> tuple[np.ndarray, CuckooFilter]:
    serialized = filters["filter"].to_pylist()
    cuckoo = CuckooFilter.from_bytes(serialized[0]) if serialized else CuckooFilter()
    return _digests_to_keys(digests["digest"].to_pylist()), cuckoo


def _serialize_filter(key: tuple[pa.Scalar], cuckoo: CuckooFilter | None) -> pa.Table:
    serialized = None if cuckoo is None else cuckoo.to_bytes()
    return pa.table(
        {"bucket": pa.array(key), "filter": pa.array([serialized], pa.binary())}
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys, cuckoo = _unpacked(digests, filters)
    return digests.select(["digest"]).filter(pa.array(cuckoo.contains(keys)))


def _insert_into_filter(key: tuple, digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys, cuckoo = _unpacked(digests, filters)
    return _serialize_filter(key, cuckoo if cuckoo.insert(keys) else None)


def _delete_from_filter(key: tuple, digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys, cuckoo = _unpacked(digests, filters)
    cuckoo.delete(keys)
    return _serialize_filter(key, cuckoo)


def _build_filter(key, digests):
    return _serialize_filter(
        key, CuckooFilter.holding(_digests_to_keys(digests["digest"].to_pylist()))
    )

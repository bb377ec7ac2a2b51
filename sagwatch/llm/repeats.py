"""Exact substring deduplication across documents, using per-shard suffix arrays.

Documents are hash-partitioned into small shards, and a suffix array finds the duplicate windows within each.
To avoid comparing all pairs of shards, every window is assigned an anchor (a minimizer): the minimum hash of
its byte n-grams, which is the same wherever the window occurs.

1. Each shard emits its anchors. An anchor found in several shards is assigned a host shard.
2. Shards send the passages with those anchors to their hosts.
3. Each host sorts the incoming windows, merges them with its own by binary search, and emits duplicate spans.
4. Each shard removes its duplicate spans.

Hashes are used only for routing. Windows are always compared by their bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sagwatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from sagwatch.llm.suffix_arrays import (
    SEPARATOR_BYTES,
    Shard,
    WindowIndex,
    spans_to_mask,
    mask_to_spans,
)
from sagwatch.session import make_package_importable

# Each routing task processes roughly this many shards' worth of anchors.
SHARDS_PER_BUCKET = 8

# An anchor's host is the first shard containing it, which co-locates the anchors of a duplicated passage. To limit
# skew, anchors in more than POPULAR_SHARDS are routed by anchor hash, and in more than CROWDED_SHARDS by window hash.
POPULAR_SHARDS = 48
CROWDED_SHARDS = 4096

_NOWHERE, _BY_WINDOW = -1, -2
_ROUTE = np.dtype([("tag", "<u4"), ("host", "<i4")])

# Output schema of each stage. In all but the last, ``start`` and ``end`` are offsets within the shard.
_ANCHORS = "bucket int, shard int, tags binary"
_ROUTES = "shard int, bucket int, routes binary"
_PASSAGES = "host int, shard int, owner long, start long, end long, bytes binary"
_REPEATS = "shard int, start long, end long"
_TRIMMED = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, width: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``; ``n_bytes``, the UTF-8 input length; ``spans``, the maximal removed
    ranges as ``start`` and ``end`` byte offsets; ``kept``, the remaining bytes; and ``text``, those bytes with
    split characters replaced by U+FFFD. Other columns are dropped. Windows are matched against the original input
    and never cross documents. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and null ids sort last.

    Memory per task is about 100 times ``shard_bytes``, or 100 times the size of a single larger document. The
    result is independent of ``shard_bytes``. A widely duplicated passage is sent to its host once per shard.
    """
    if width < SEPARATOR_BYTES:
        raise ValueError(f"width must be at least {SEPARATOR_BYTES}")
    make_package_importable(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    total_bytes = (
        texts_df.agg(F.sum(F.length("bytes") + SEPARATOR_BYTES)).first()[0] or 0
    )
    tasks = _DeduplicationTasks(
        width, total_bytes // shard_bytes + 1, POPULAR_SHARDS, CROWDED_SHARDS
    )

    def group_by_shard():
        # Every call builds the same plan, so Spark shuffles the texts once and reads the shuffle output four times.
        return texts_df.withColumn(
            "shard", F.pmod(F.hash("doc_id", "bytes"), F.lit(tasks.shards))
        ).groupBy("shard")

    anchors = (
        group_by_shard()
        .applyInArrow(lambda key, rows: tasks.announce(key, rows), _ANCHORS)
        .groupBy("bucket")
    )
    routes = anchors.applyInArrow(
        lambda anchor_rows: tasks.route(anchor_rows), _ROUTES
    ).groupBy("shard")
    passages_df = (
        group_by_shard()
        .cogroup(routes)
        .applyInArrow(
            lambda key, rows, route_rows: tasks.send(key, rows, route_rows), _PASSAGES
        )
    )
    host_groups = group_by_shard().cogroup(passages_df.groupBy("host"))
    repeats = host_groups.applyInArrow(
        lambda key, rows, passages: tasks.merge(key, rows, passages), _REPEATS
    ).groupBy("shard")
    deduplicated_df = (
        group_by_shard().cogroup(repeats).applyInArrow(_remove_spans, _TRIMMED)
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


@dataclass(frozen=True)
class _DeduplicationTasks:
    """Deduplication stages, each run on one shard or anchor bucket. An anchor packs a bucket id and a 32-bit tag."""

    width: int
    shards: int
    popular: int
    crowded: int

    def announce(self, key: tuple, rows: pa.Table) -> pa.Table:
        anchors = np.sort(self._anchors(_build_shard(rows)[1])[2])
        anchors = anchors[run_starts(anchors)]
        buckets = (anchors >> 32).astype(np.int32)
        bucket_starts = run_starts(buckets)
        tags = to_binary_array(
            anchors.astype("<u4"), np.append(bucket_starts, len(anchors))
        )
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "shard": pa.repeat(key[0], len(bucket_starts)),
                "tags": tags,
            }
        )

    def route(self, anchor_rows: pa.Table) -> pa.Table:
        tags, offsets = flatten_bytes(anchor_rows["tags"].combine_chunks())
        shard_ids = np.repeat(anchor_rows["shard"].to_numpy(), np.diff(offsets) // 4)
        pairs = np.sort(tags.view("<u4").astype(np.int64) << 31 | shard_ids)
        tag_starts = run_starts(pairs >> 31)
        shard_counts = np.diff(tag_starts, append=len(pairs))
        tag_starts = tag_starts[shard_counts > 1]
        shard_counts = shard_counts[shard_counts > 1]
        tags, first_shards = np.divmod(pairs[tag_starts], 2**31)
        hosts = np.select(
            [shard_counts > self.crowded, shard_counts > self.popular],
            [_BY_WINDOW, tags % self.shards],
            first_shards,
        )

        shard_ids = (pairs[concat_ranges(tag_starts, shard_counts)] % 2**31).astype(
            np.int32
        )
        order = np.argsort(shard_ids)
        routes = np.empty(len(shard_ids), _ROUTE)
        routes["tag"], routes["host"] = (
            np.repeat(tags, shard_counts)[order],
            np.repeat(hosts, shard_counts)[order],
        )
        shard_starts = run_starts(shard_ids[order])
        bucket = pa.repeat(anchor_rows["bucket"][0], len(shard_starts))
        routes = to_binary_array(routes, np.append(shard_starts, len(routes)))
        return pa.table(
            {
                "shard": shard_ids[order][shard_starts],
                "bucket": bucket,
                "routes": routes,
            }
        )

    def send(self, key: tuple, rows: pa.Table, route_rows: pa.Table) -> pa.Table:
        """Emit runs of windows that share a host. Among identical passages, keep those with the lowest owner id."""
        shard = _build_shard(rows)[1]
        hosts = self._hosts(shard, route_rows)
        boundaries = np.append(run_starts(hosts), len(hosts))
        routed_runs = np.flatnonzero(hosts[boundaries[:-1]] != _NOWHERE)
        starts = boundaries[routed_runs]
        ends = boundaries[routed_runs + 1] + self.width - 1
        content = to_binary_array(
            shard.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )
        owners = shard.owners[shard.text_at(starts)]
        _, codes, min_owners = _deduplicate_passages(content, owners)
        passages = {
            "host": hosts[starts],
            "shard": pa.repeat(key[0], len(starts)),
            "owner": owners,
        }
        remote_content = pc.if_else(hosts[starts] != key[0].as_py(), content, None)
        return pa.table(
            passages | {"start": starts, "end": ends, "bytes": remote_content}
        ).filter(owners == min_owners[codes])

    def merge(self, key: tuple, rows: pa.Table, passages: pa.Table) -> pa.Table:
        """Find duplicate spans in a host shard and its incoming passages. Null ``bytes`` marks a local passage."""
        shard = _build_shard(rows)[1]
        index = WindowIndex(shard, self.width)
        duplicate_spans = []
        local = passages.filter(passages["bytes"].is_null())
        remote = passages.drop_null()
        if len(remote):
            shard_ids, owners, starts, ends = (
                remote[name].to_numpy() for name in ("shard", "owner", "start", "end")
            )
            distinct, codes, min_owners = _deduplicate_passages(
                remote["bytes"].combine_chunks(), owners
            )
            remote_shard = Shard(distinct, min_owners)
            remote_index = WindowIndex(remote_shard, self.width)
            index.merge(
                remote_index,
                spans_to_mask(
                    local["start"].to_numpy(), local["end"].to_numpy(), len(shard.data)
                ),
            )

            # Later copies of a passage are removed in full; the earliest lose only the duplicate spans within it.
            is_later_copy = owners > min_owners[codes]
            duplicate_spans.append(
                (shard_ids[is_later_copy], starts[is_later_copy], ends[is_later_copy])
            )
            match_starts, match_ends = remote_index.repeats()
            match_offsets = np.searchsorted(match_starts, remote_shard.starts)
            counts = (
                np.diff(match_offsets, append=len(match_starts))[codes] * ~is_later_copy
            )
            matches = concat_ranges(match_offsets[codes], counts)
            shift = np.repeat(starts - remote_shard.starts[codes], counts)
            duplicate_spans.append(
                (
                    np.repeat(shard_ids, counts),
                    match_starts[matches] + shift,
                    match_ends[matches] + shift,
                )
            )
        starts, ends = index.repeats()
        duplicate_spans.append(
            (np.full(len(starts), key[0].as_py(), np.int32), starts, ends)
        )
        return pa.table(
            [np.concatenate(column) for column in zip(*duplicate_spans)],
            ["shard", "start", "end"],
        )

    def _anchors(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor of each run of windows that share an anchor."""
        ngram_size = max(self.width * 2 // 3 // 8, 1) * 8
        min_hashes = _rolling_hashes(shard, ngram_size)
        n_covered = 1
        while n_covered <= self.width - ngram_size:
            step = min(n_covered, self.width - ngram_size + 1 - n_covered)
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered += step
        min_hashes |= np.uint64(1)
        min_hashes *= shard.has_window(self.width)
        starts = run_starts(min_hashes)
        valid_runs = np.flatnonzero(min_hashes[starts])
        hashes = mix_hashes(min_hashes[starts[valid_runs]]) >> np.uint64(1)
        n_buckets = -(-self.shards // SHARDS_PER_BUCKET)
        return (
            starts[valid_runs],
            np.diff(starts, append=len(min_hashes))[valid_runs],
            hashes.astype(np.int64) % (n_buckets << 32),
        )

    def _hosts(self, shard: Shard, route_rows: pa.Table) -> np.ndarray:
        """Return the host shard for the window at each position."""
        hosts = np.full(len(shard.data), _NOWHERE, np.int32)
        if len(route_rows):
            packed, offsets = flatten_bytes(route_rows["routes"].combine_chunks())
            routes = packed.view(_ROUTE)
            buckets = np.repeat(
                route_rows["bucket"].to_numpy().astype(np.int64),
                np.diff(offsets) // _ROUTE.itemsize,
            )
            starts, lengths, anchors = self._anchors(shard)
            route_idx = (
                pc.index_in(anchors, pa.array(buckets << 32 | routes["tag"]))
                .fill_null(-1)
                .to_numpy()
            )
            has_route = route_idx >= 0
            hosts[concat_ranges(starts[has_route], lengths[has_route])] = np.repeat(
                routes["host"][route_idx[has_route]], lengths[has_route]
            )
        if (route_by_window := hosts == _BY_WINDOW).any():
            hosts[route_by_window] = _rolling_hashes(shard, self.width)[
                route_by_window
            ] % np.uint64(self.shards)
        return hosts


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    rows, shard = _build_shard(rows)
    is_duplicate = spans_to_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(shard.data)
    )
    starts, ends = mask_to_spans(is_duplicate)
    doc_starts = shard.starts[shard.text_at(starts)]
    span_offsets = np.append(np.searchsorted(starts, shard.starts), len(starts))
    spans = to_list_array(
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        ),
        span_offsets,
    )
    n_bytes = shard.ends - shard.starts
    kept_bytes = to_binary_array(
        shard.data[shard.is_text & ~is_duplicate],
        sizes_to_offsets(n_bytes) - sizes_to_offsets(ends - starts)[span_offsets],
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": n_bytes,
            "spans": spans,
            "kept": kept_bytes,
        }
    )


def _build_shard(rows: pa.Table) -> tuple[pa.Table, Shard]:
    """Sort the rows and build a shard. Sorting keeps offsets deterministic across stages and task retries."""
    rows = rows.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
    return rows, Shard(
        rows["bytes"].combine_chunks(),
        rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
    )


def _deduplicate_passages(
    passages: pa.Array, owners: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, each input's dictionary code, and the minimum owner id per distinct passage."""
    encoded = passages.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_owners = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    return encoded.dictionary, codes, min_owners


def _rolling_hashes(shard: Shard, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    blocks = shard.eight_bytes()
    hashes = np.ones_like(blocks)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes[: len(blocks[offset:])] += blocks[offset:]
        mix_hashes(hashes)
    return hashes

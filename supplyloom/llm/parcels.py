"""Shuffle large numbers of small records as compressed payloads.

With one row per record, the row overhead would be several times the record size. One payload per
sender and receiver is cheap only with few receivers, as the payload count grows quadratically with
the data. Each task therefore writes to at most ``fan_out`` receivers. If there are more, one or two
extra shuffle stages route records to progressively narrower ranges of receivers. This keeps
payloads large at any scale.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from supplyloom.llm import cluster
from supplyloom.llm.arrays import find_runs

FAN_OUT = 4096
PAYLOAD_SCHEMA = "box int, body binary"


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records of ``fields`` 64-bit integers into ``boxes`` numbered partitions.

    Records are the columns of a matrix. The first field is a non-negative key, which maps to
    partition ``key // keys_per_box``. Within a payload, records are sorted by their first
    ``sorted_fields`` fields, which are delta-encoded.
    """

    boxes: int
    keys_per_box: int
    fields: int
    fan_out: int = FAN_OUT
    sorted_fields: int = 1

    def send(self, records: np.ndarray, sender: int) -> pa.Table:
        """Encode records as ``PAYLOAD_SCHEMA`` rows within a task. ``sender`` is a partition id."""
        return self._parcels(records, sender, self._spans()[0])

    def deliver(self, payloads: DataFrame) -> GroupedData:
        """Shuffle payloads and group them by the destination partition of their records."""
        for span in self._spans()[1:]:

            def forward_payloads(incoming, *, span=span):
                return self._parcels(
                    self.open(incoming), incoming["box"][0].as_py(), span
                )

            payloads = cluster.group_round_robin(payloads, "box").applyInArrow(
                forward_payloads, PAYLOAD_SCHEMA
            )
        return cluster.group_round_robin(payloads, "box")

    def open(self, payloads: pa.Table) -> np.ndarray:
        """Decode payloads into a record matrix within a task."""
        decoded = (self._unpacked(body) for body in payloads["body"].to_pylist())
        return np.hstack([np.zeros((self.fields, 0), np.int64), *decoded])

    def _spans(self) -> list[int]:
        """Return the width of the partition range that a record is routed to at each hop."""
        hops = next(
            count for count in range(1, 64) if self.fan_out**count >= self.boxes
        )
        radix = next(
            size for size in range(1, self.fan_out + 1) if size**hops >= self.boxes
        )
        return [radix**hop for hop in reversed(range(hops))]

    def _parcels(self, records: np.ndarray, sender: int, span: int) -> pa.Table:
        records = records.take(np.lexsort(records[: self.sorted_fields][::-1]), axis=1)
        ranges = find_runs(records[0] // self.keys_per_box // span)
        partition_ids = pa.array(
            [range_id * span + sender % span for range_id, _ in ranges], pa.int32()
        )
        bodies = pa.array(
            [self._packed(records[:, run]) for _, run in ranges], pa.binary()
        )
        return pa.table({"box": partition_ids, "body": bodies})

    def _packed(self, records: np.ndarray) -> bytes:
        """Compress records as offsets from each field's minimum, omitting all-zero byte planes."""
        minimums = records.min(axis=1, keepdims=True)
        deltas = np.ascontiguousarray(records - minimums, "<i8")
        deltas[: self.sorted_fields, 1:] = np.diff(deltas[: self.sorted_fields])
        plane_mask = (
            np.bitwise_or.reduce(deltas, axis=1).view(np.uint8).reshape(-1, 8) != 0
        )
        planes = (
            deltas.view(np.uint8).reshape(self.fields, -1, 8).swapaxes(1, 2)[plane_mask]
        )
        header = np.append(minimums, deltas.shape[1]).astype("<i8").tobytes()
        return (
            header
            + np.packbits(plane_mask).tobytes()
            + zstandard.compress(planes.tobytes(), 1)
        )

    def _unpacked(self, body: bytes) -> np.ndarray:
        header = np.frombuffer(body, "<i8", self.fields + 1)
        plane_mask = np.unpackbits(
            np.frombuffer(body, np.uint8, self.fields, header.nbytes)
        ).view(bool)
        planes = np.frombuffer(
            zstandard.decompress(body[header.nbytes + self.fields :]), np.uint8
        )
        deltas = np.zeros((self.fields, header[-1]), "<i8")
        plane_view = deltas.view(np.uint8).reshape(self.fields, -1, 8).swapaxes(1, 2)
        plane_view[plane_mask.reshape(-1, 8)] = planes.reshape(-1, header[-1])
        deltas[: self.sorted_fields] = np.cumsum(deltas[: self.sorted_fields], axis=1)
        return deltas + header[:-1, None]

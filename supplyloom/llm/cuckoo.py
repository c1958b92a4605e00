"""A vectorized cuckoo filter (Fan et al., 2014) that operates on arrays of keys."""

import numpy as np

from supplyloom.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_EVICTIONS = 500


class CuckooFilter:
    """An approximate set of 64-bit keys that supports deletion and uses 2 to 5 bytes per key.

    Each key is stored as a 16-bit fingerprint in one of its two candidate buckets, which are rows
    of four slots. There are no false negatives, and the false positive rate is about 1 in 9,000.
    """

    def __init__(self, rows: int = 16):
        self.slots = np.zeros((rows, SLOTS_PER_BUCKET), "<u2")

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, leaving spare capacity."""
        rows = 16
        while rows * SLOTS_PER_BUCKET * MAX_LOAD_FACTOR < 1.25 * len(keys) or not (
            cuckoo := cls(rows)
        ).insert(keys):
            rows *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of ``to_bytes``."""
        cuckoo = cls()
        cuckoo.slots = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        return cuckoo

    def to_bytes(self) -> bytes:
        """Serialize the slots in row-major order."""
        return self.slots.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self.slots)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        return self._matching_slots(keys)[1].any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. On overflow, leave the filter unchanged and return False."""
        if len(self) + len(keys) > MAX_LOAD_FACTOR * self.slots.size:
            return False
        slots, (fingerprints, rows) = self.slots.copy(), self._tags_and_rows(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                self.slots = slots
                return True
            # Insert one fingerprint per bucket. The rest, and any evicted, try their alternate bucket.
            buckets, inserted = np.unique(rows, return_index=True)
            is_free = slots[buckets] == 0
            eviction_slot = rng.integers(SLOTS_PER_BUCKET, size=len(buckets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), eviction_slot)
            slots[buckets, slot], fingerprints[inserted] = (
                fingerprints[inserted],
                slots[buckets, slot],
            )
            fingerprints, rows = (
                fingerprints[fingerprints != 0],
                rows[fingerprints != 0],
            )
            rows = self._other_rows(rows, fingerprints)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys, each of which must have been inserted."""
        while len(keys):
            slot_indices, matches = self._matching_slots(keys)
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            matched_slots = slot_indices[np.arange(len(keys)), matches.argmax(axis=1)]
            slots_to_clear, deleted_indices = np.unique(
                matched_slots, return_index=True
            )
            self.slots.flat[slots_to_clear] = 0
            keys = np.delete(keys, deleted_indices)

    def _tags_and_rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = (hashes >> np.uint64(40)) % np.uint64(0xFFFF) + np.uint64(1)
        return fingerprints.astype(np.uint16), (
            hashes % np.uint64(len(self.slots))
        ).astype(np.int64)

    def _other_rows(self, rows: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return rows ^ (
            mix64(fingerprints.astype(np.uint64)) % np.uint64(len(self.slots))
        ).astype(np.int64)

    def _matching_slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's eight candidate slots and a mask of those holding its fingerprint."""
        fingerprints, rows = self._tags_and_rows(keys)
        buckets = np.stack([rows, self._other_rows(rows, fingerprints)], axis=1)
        slot_indices = (
            buckets[:, :, None] * SLOTS_PER_BUCKET + np.arange(SLOTS_PER_BUCKET)
        ).reshape(len(keys), 2 * SLOTS_PER_BUCKET)
        return slot_indices, self.slots.ravel()[slot_indices] == fingerprints[:, None]

"""A cuckoo filter over SHA-256 digests that keeps the digests behind its tags."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 200
FULL = 0.9


class CuckooIndex:
    """Digests (rows of four 64-bit words), each with an entry number.

    A digest's 16-bit tag lies in one of two buckets. A tag that matches is
    only a hint: the whole digest of its entry decides. When tags no longer
    find room, the filter doubles and is filled again from the stored digests.
    All steps work on arrays of digests.
    """

    def __init__(self, buckets: int = 1024):
        self.digests = np.empty((buckets * SLOTS, 4), np.uint64)
        self.live = np.zeros(buckets * SLOTS, bool)
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.zeros((buckets, SLOTS), np.int64)

    def _tag_and_bucket(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (digests[:, 0] % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
        return tags, (digests[:, 1] % np.uint64(len(self.tags))).astype(np.int64)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """The second bucket of a tag in either of its buckets; the bucket count is a power of two."""
        return buckets ^ ((tags.astype(np.int64) * 0x5BD1E995) & (len(self.tags) - 1))

    def _hits(self, digests: np.ndarray):
        """Places whose tag matches and whose stored digest is the same: query, bucket, slot."""
        tags, first = self._tag_and_bucket(digests)
        for buckets in (first, self._other(first, tags)):
            query, slot = np.nonzero(self.tags[buckets] == tags[:, None])
            same = (self.digests[self.entries[buckets[query], slot]] == digests[query]).all(axis=1)
            yield query[same], buckets[query[same]], slot[same]

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The entry of each digest, -1 where it isn't in the index."""
        found = np.full(len(digests), -1, np.int64)
        for query, bucket, slot in self._hits(digests):
            found[query] = self.entries[bucket, slot]
        return found

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Add distinct digests that aren't in the index; returns their entries."""
        entries = np.arange(self.size, self.size + len(digests))
        while len(self.digests) < self.size + len(digests):
            self.digests = np.concatenate([self.digests, np.empty_like(self.digests)])
            self.live = np.concatenate([self.live, np.zeros_like(self.live)])
        self.digests[entries], self.live[entries] = digests, True
        self.size += len(digests)
        if self.live.sum() > FULL * self.tags.size or not self._place(entries):
            self._grow()
        return entries

    def delete(self, digests: np.ndarray) -> None:
        """Take digests out; those that aren't in the index are ignored."""
        for _, bucket, slot in self._hits(digests):
            self.tags[bucket, slot] = 0
            self.live[self.entries[bucket, slot]] = False

    def _grow(self) -> None:
        buckets = len(self.tags)
        entries = np.nonzero(self.live)[0]
        while True:
            buckets *= 2
            self._clear(buckets)
            if len(entries) <= FULL * self.tags.size and self._place(entries):
                return

    def _place(self, entries: np.ndarray) -> bool:
        """Give each entry's tag a slot, moving others to their second bucket; False if some find none."""
        tags, buckets = self._tag_and_bucket(self.digests[entries])
        full = self.tags[buckets].all(axis=1)
        buckets[full] = self._other(buckets[full], tags[full])
        moves = 0
        while len(entries):
            _, turn = np.unique(buckets, return_index=True)  # one newcomer a bucket at a time
            bucket, tag, entry = buckets[turn], tags[turn], entries[turn]
            free = self.tags[bucket] == 0
            crowded = ~free.any(axis=1)
            moves += crowded.any()
            if moves > MAX_MOVES:
                return False
            slot = np.where(crowded, (entry + moves) % SLOTS, free.argmax(axis=1))
            out_tag, out_entry = self.tags[bucket, slot][crowded], self.entries[bucket, slot][crowded]
            self.tags[bucket, slot], self.entries[bucket, slot] = tag, entry
            wait = np.ones(len(entries), bool)
            wait[turn] = False
            entries = np.concatenate([entries[wait], out_entry])
            tags, buckets = (np.concatenate([tags[wait], out_tag]),
                             np.concatenate([buckets[wait], self._other(bucket[crowded], out_tag)]))
        return True

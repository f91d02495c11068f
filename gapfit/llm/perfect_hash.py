"""A static map from byte strings to integers, with exactly one slot per key."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest as hash_bytes


class PerfectHash:
    """A minimal perfect hash table built with hash-and-displace (Belazzougui et al., 2009).

    A first-level hash assigns keys to buckets. Each multi-key bucket, largest first, gets a seed
    that maps its keys to free slots. Single-key buckets skip the seed search and store the slot
    directly, encoded as ``~slot``.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        size = max(1, len(entries))
        self.seeds = [1] * size
        self.keys: list[bytes | None] = [None] * size
        buckets: dict[int, list[bytes]] = {}
        for key in entries:
            buckets.setdefault(hash_bytes(key) % size, []).append(key)

        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        for bucket, keys in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(keys) == 1:
                slots = [next(free_slots)]
                self.seeds[bucket] = ~slots[0]
            else:
                self.seeds[bucket], slots = self._displace(keys)
            for key, slot in zip(keys, slots):
                self.keys[slot] = key
        self.values = [entries.get(key) for key in self.keys]

    def _displace(self, keys: list[bytes]) -> tuple[int, list[int]]:
        for seed in count(1):
            slots = [hash_bytes(key, seed) % len(self.keys) for key in keys]
            if len({slot for slot in slots if self.keys[slot] is None}) == len(keys):
                return seed, slots

    def get(self, key: bytes) -> int | None:
        """Return the value for `key`, or None if it is missing, using a single key comparison."""
        size = len(self.keys)
        seed = self.seeds[hash_bytes(key) % size]
        slot = ~seed if seed < 0 else hash_bytes(key, seed) % size
        return self.values[slot] if self.keys[slot] == key else None

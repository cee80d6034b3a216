"""A minimal perfect hash over a fixed list of byte strings, built with hash-and-displace."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest

_PRIME = 2**31 - 1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps *n* keys to exactly *n* slots without collisions, so a lookup takes one probe.

    Keys are hashed into small buckets, which are placed largest first. Each bucket gets a *pilot*:
    a value that, when XORed with the hashes of its keys, maps all of them to free slots.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = [xxh3_64_intdigest(key) for key in keys]
        if not keys or len(set(hashes)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._buckets = 1 + self._size // _KEYS_PER_BUCKET
        self._pilots = [0] * self._buckets
        self._keys = [b""] * self._size
        self._positions = [0] * self._size

        buckets = defaultdict(list)
        for position, key_hash in enumerate(hashes):
            buckets[key_hash % self._buckets].append(position)
        free_slots = set(range(self._size))
        for bucket, positions in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            self._pilots[bucket], slots = self._place(
                [hashes[i] for i in positions], free_slots
            )
            for position, slot in zip(positions, slots):
                self._keys[slot], self._positions[slot] = keys[position], position

    def find(self, key: bytes) -> int | None:
        """Return the key's position in the original list, or ``None`` if it is not present."""
        key_hash = xxh3_64_intdigest(key)
        slot = (key_hash ^ self._pilots[key_hash % self._buckets]) % _PRIME % self._size
        return self._positions[slot] if self._keys[slot] == key else None

    def _place(self, hashes: list[int], free_slots: set[int]) -> tuple[int, list[int]]:
        if len(hashes) == 1:
            slot = free_slots.pop()
            return hashes[0] ^ slot, [slot]
        for attempt in count():
            pilot = attempt * _GOLDEN_RATIO % 2**64
            slots = [(key_hash ^ pilot) % _PRIME % self._size for key_hash in hashes]
            if len(free_slots.intersection(slots)) == len(slots):
                free_slots.difference_update(slots)
                return pilot, slots

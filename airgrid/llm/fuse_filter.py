"""Binary fuse filters: static membership filters of about 9 bits a key with 1 false positive in 256."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from airgrid.llm.texts import mix


@dataclass
class FuseFilter:
    """Fingerprints in overlapping segments; a key's three slots lie in three consecutive segments."""

    seed: int
    segment: int
    slots: np.ndarray

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = mix(keys ^ np.uint64(self.seed))
        starts = len(self.slots) // self.segment - 2
        first = (hashed >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)
        size = np.uint64(self.segment)
        within = np.stack([hashed, hashed >> np.uint64(11), mix(hashed)]) % size
        places = ((first + np.arange(3, dtype=np.uint64)[:, None]) * size + within).astype(np.int64)
        return places, (mix(hashed ^ np.uint64(0xA5A5)) & np.uint64(255)).astype(np.uint8)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that are certainly not in the filter."""
        if not len(self.slots):
            return np.zeros(len(keys), bool)
        (a, b, c), mark = self._places(keys)
        return self.slots[a] ^ self.slots[b] ^ self.slots[c] == mark

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of the given 64-bit keys; repeated keys count once."""
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        if not n:
            return cls(0, 1, np.empty(0, np.uint8))
        segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        size = (math.ceil(n * spare / segment) + 2) * segment
        for seed in range(1, 1000):
            made = cls(seed * 0x9E3779B97F4A7C15 % 2**64, segment, np.zeros(size, np.uint8))
            if made._fill(keys):
                return made
        raise RuntimeError("no seed gave a binary fuse filter")

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys that are alone in a slot, layer by layer, then set the slots in reverse order."""
        places, marks = self._places(keys)
        size = len(self.slots)
        count = np.bincount(places.ravel(), minlength=size)
        ids = np.bincount(places.ravel(), np.tile(np.arange(len(keys), dtype=np.float64), 3), size)
        layers, left = [], len(keys)
        alone = np.flatnonzero(count == 1)
        while len(alone):
            key, first = np.unique(ids[alone].astype(np.int64), return_index=True)
            layers.append((key, alone[first]))
            left -= len(key)
            touched = places[:, key].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(ids, touched, np.tile(key.astype(np.float64), 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left:
            return False
        for key, slot in reversed(layers):
            a, b, c = places[:, key]
            self.slots[slot] = 0
            self.slots[slot] = marks[key] ^ self.slots[a] ^ self.slots[b] ^ self.slots[c]
        return True

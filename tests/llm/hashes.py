"""Synthetic fingerprints for the Hamming distance search tests."""

import random


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    """Return clusters of distinct signed values with pairs at every small Hamming distance."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(9))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(720)
    )
    values = {centres[n % len(centres)] ^ mask for n, mask in enumerate(flip_masks)}
    return sorted((value + 2**63) % 2**64 - 2**63 for value in values)

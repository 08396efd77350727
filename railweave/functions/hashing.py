"""Ids and random draws that depend on a key alone, not on how rows are stored or retried."""

from math import pi

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, cos, lit, log, md5, sqrt, substring

_HEX_DIGITS = 15


def stable_id(key: Column | str) -> Column:
    """A non-negative 60-bit id: the start of the key's MD5, which any tool can recompute."""
    return conv(substring(md5(key), 1, _HEX_DIGITS), 16, 10).cast("long")


def seeded_hash(key: Column | str, seed: int, purpose: str) -> Column:
    """A random 60-bit number per key; draws for different purposes are independent."""
    return stable_id(concat(lit(f"{seed}:{purpose}:"), key))


def uniform_draw(key: Column | str, seed: int, purpose: str) -> Column:
    """A uniform draw above 0 and up to 1 per key."""
    return (seeded_hash(key, seed, purpose) + 1) / float(16**_HEX_DIGITS)


def normal_draw(key: Column | str, seed: int) -> Column:
    """A standard normal draw per key, by the Box-Muller transform."""
    radius = sqrt(log(uniform_draw(key, seed, "radius")) * -2)
    return radius * cos(uniform_draw(key, seed, "angle") * (2 * pi))


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of this name gives for columns of 64-bit integers."""
    first = 0x9E3779B185EBCA87
    second = 0xC2B2AE3D27D4EB4F
    third = 0x165667B19E3779F9
    fourth = 0x85EBCA77C2B2AE63
    fifth = 0x27D4EB2F165667C5
    digest = np.array([42], np.uint64)
    for column in columns:
        lane = column.view(np.uint64) * second
        digest = (digest + (fifth + 8)) ^ ((lane << 31 | lane >> 33) * first)
        digest = (digest << 27 | digest >> 37) * first + fourth
        digest = (digest ^ digest >> 33) * second
        digest = (digest ^ digest >> 29) * third
        digest ^= digest >> 32
    return digest.view(np.int64)

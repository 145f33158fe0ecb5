"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.sources.workspace import stored as stored

# White space that separates words and is stripped from line ends: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\f\r"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    # lower() equals the ASCII rule on all-ASCII text and is much faster than translate().
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def row_key(*columns: str | Column) -> tuple[Column, Column]:
    """A 128-bit fingerprint of a row's columns as two longs; nulls are allowed."""
    return F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_memory() -> None:
    """Hand memory that Arrow and the C library keep for later back to the system."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call; others hand memory back by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def freeing_memory(run: Callable[[Iterator[Any]], Iterator[Any]]) -> Callable:
    """Let a function over batches hand unused memory back once it has seen them all.

    Spark keeps Python workers for later stages, and what idle ones hold is missing there.
    """

    @functools.wraps(run)
    def freeing(batches: Iterator[Any]) -> Iterator[Any]:
        yield from run(batches)
        release_memory()

    return freeing

"""Message key assignment, and deterministic sampling of state updates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    md5,
    pmod,
    replace,
    split,
    struct,
    substring,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from streamlens.functions.numbers import Operand, to_column, to_decimal

# Each stage re-keys a message to (MULTIPLIER * key + ADDEND) mod keyspace; RANDOM_SEED seeds its random sampling.
MULTIPLIER = 103183
ADDEND = 116803
RANDOM_SEED = 123123

# Up to this keyspace size, the product of two keys fits in 64 bits.
_MAX_LONG_SAFE_KEYSPACE = 3_000_000_000


def rekey(key: Operand, keyspace: Operand) -> Column:
    """Apply one re-keying stage. The result is exact and non-negative for any 64-bit key.

    The multiplier is prime, so this permutes any keyspace whose size is not a multiple of it.
    """
    return apply_rekey_stages(key, MULTIPLIER, ADDEND, keyspace)


def rekey_as_decimal(
    key: Operand, parallelism: Operand, keys_per_partition: Operand
) -> Column:
    """Compute ``rekey`` as a decimal, for a keyspace of ``parallelism * keys_per_partition`` that may exceed 64 bits."""
    return pmod(
        to_decimal(key, 19) * MULTIPLIER + ADDEND,
        to_decimal(parallelism, 19) * to_decimal(keys_per_partition, 19),
    )


def rekey_large_keyspace(
    key: Operand, parallelism: Operand, keys_per_partition: Operand
) -> Column:
    """Compute ``rekey`` for a keyspace of any size. Returns null if the new key overflows 64 bits."""
    keyspace = try_multiply(
        to_column(parallelism).cast("long"), to_column(keys_per_partition)
    )
    long_result = (pmod(to_column(key), keyspace) * MULTIPLIER + ADDEND) % keyspace
    decimal_result = rekey_as_decimal(key, parallelism, keys_per_partition).try_cast(
        "long"
    )
    return when(keyspace <= _MAX_LONG_SAFE_KEYSPACE, long_result).otherwise(
        decimal_result
    )


def key_after_stages(key: Operand, keyspace: int, num_stages: int) -> Column:
    """Return the key, modulo the keyspace, after ``num_stages`` re-keying stages."""
    multiplier, addend = 1, 0
    for _ in range(num_stages):
        multiplier = multiplier * MULTIPLIER % keyspace
        addend = (addend * MULTIPLIER + ADDEND) % keyspace
    return apply_rekey_stages(key, multiplier, addend, keyspace)


def compose_rekey_stages(num_stages: Operand, keyspace: Operand) -> Column:
    """Compose ``num_stages`` consecutive re-keying stages into one struct of ``multiplier`` and ``addend``.

    Evaluate this once per run and pass both fields to ``apply_rekey_stages``, so that each message needs a single
    multiplication regardless of pipeline depth. Uses exponentiation by squaring, which processes at most 63 bits.
    """

    def make_coefficients(multiplier: Column, addend: Column) -> Column:
        return struct(
            multiplier.cast("long").alias("multiplier"),
            addend.cast("long").alias("addend"),
        )

    def compose(coefficients: Column, multiplier: Operand, addend: Operand) -> Column:
        return make_coefficients(
            apply_rekey_stages(coefficients["multiplier"], multiplier, 0, keyspace),
            apply_rekey_stages(coefficients["addend"], multiplier, addend, keyspace),
        )

    def apply_step(acc: Column, step: Column) -> Column:
        doubled = compose(acc, acc["multiplier"], acc["addend"])
        return when(step == "0", doubled).otherwise(compose(acc, MULTIPLIER, ADDEND))

    # Every bit doubles the stage count ("0"); a set bit then adds one more stage ("1").
    steps = split(replace(F.bin(to_column(num_stages)), lit("1"), lit("01")), "")
    return aggregate(steps, make_coefficients(lit(1), lit(0)), apply_step)


def apply_rekey_stages(
    key: Operand, multiplier: Operand, addend: Operand, keyspace: Operand
) -> Column:
    """Compute ``(multiplier * key + addend) mod keyspace`` without overflow."""
    modulus = to_column(keyspace)
    reduced_key = pmod(to_column(key).cast("long"), modulus)
    long_result = (reduced_key * to_column(multiplier) + to_column(addend)) % modulus
    if isinstance(keyspace, int) and keyspace <= _MAX_LONG_SAFE_KEYSPACE:
        return long_result
    decimal_result = (
        to_decimal(reduced_key, 19) * to_decimal(multiplier, 19) + to_column(addend)
    ) % modulus
    return when(modulus <= _MAX_LONG_SAFE_KEYSPACE, long_result).otherwise(
        decimal_result.cast("long")
    )


def subtask_local_key(
    seq: Operand, subtask: Operand, keys_per_partition: Operand
) -> Column:
    """Return a key in the subtask's own range, so keys never collide across subtasks; null on 64-bit overflow."""
    range_size = to_column(keys_per_partition)
    return try_add(
        pmod(to_column(seq), range_size), try_multiply(range_size, to_column(subtask))
    )


def window_output_key(
    key: Operand, message_count: Operand, keyspace: Operand
) -> Column:
    """Return a window's output key: ``key`` is re-keyed if several messages were merged, and unchanged otherwise."""
    return when(to_column(message_count) > 1, rekey(key, keyspace)).otherwise(
        to_column(key)
    )


def partition_for_key(key: Operand, num_partitions: int) -> Column:
    """Hash a key to one of ``num_partitions`` output partitions. The assignment depends only on the key."""
    return pmod(xxhash64(to_column(key)), lit(num_partitions)).cast("int")


def deterministic_random(seq: Operand) -> Column:
    """Cheaply hash the sequence number to a uniform signed 32-bit integer that is stable across replays."""
    return F.hash(lit(RANDOM_SEED), to_column(seq))


def draw(seq: Operand) -> Column:
    """Hash the sequence number to a uniform integer in [0, 2**32), using MD5 so other systems can reproduce it."""
    digest = md5(concat(lit(f"{RANDOM_SEED}:"), to_column(seq).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def should_update_state(random_value: Operand, probability: float) -> Column:
    """Return whether a message is sampled for a state update, given its ``random_value`` in [0, 2**32)."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {probability}")
    return to_column(random_value) < probability * 2.0**32

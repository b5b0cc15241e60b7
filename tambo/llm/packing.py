"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Only the histogram of piece lengths decides how many sequences are needed. A configuration says how many pieces of
each length share one sequence. The linear program over configurations asks how often to use each, in fractions. It is
solved by multiplicative weights: every length has a price, a knapsack finds the configuration that is worth most, and
the prices of what it covers fall. The uses summed over all rounds are the solution. They are rounded to whole
sequences, the program is solved again for the pieces left, and what remains in the end is placed by best fit. The plan
has some thousand configurations at any input size. Pieces take their places in it by their rank among equal lengths.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.common import WORD, rows_at_a_time, running_total, staged
from tambo.llm.words import UNCOMMON, UNSPACED, read_tokenizer, special_tokens, tokenizer

#: New words after which a Python process forgets those that it has not met since as many new words before.
RECENT = 250_000

#: Whole texts that a task takes from Spark and encodes at a time.
TEXTS_AT_A_TIME = 500


@functools.lru_cache(maxsize=4)
def remembered(tokenizer_json: str) -> list[dict[str, bytes]]:
    """Words that this Python process has encoded: those met lately, and those met before them."""
    return [{}, {}]


def encode_words(texts: list[str], tokenizer_json: str) -> Iterator[bytes]:
    """The token ids of each text as little-endian 32-bit numbers, without added special tokens.

    For vocabularies that drop white space and encode each word by itself, a text's ids are those of its words in a
    row. Words repeat, so each is encoded once and remembered as long as it keeps coming. Texts with special tokens or
    uncommon characters are split at white space only, and the tokenizer splits further.
    """
    memory, special = remembered(tokenizer_json), special_tokens(tokenizer_json)
    for begin in range(0, len(texts), TEXTS_AT_A_TIME):
        known, older = memory
        split = [re.findall(WORD, t) if UNCOMMON(t) or special.search(t) else UNSPACED.findall(t.lower())
                 for t in texts[begin:begin + TEXTS_AT_A_TIME]]
        missing = set().union(*split) - known.keys()
        known.update((w, older[w]) for w in missing & older.keys())
        new = list(missing - older.keys())
        if new:
            got = tokenizer(tokenizer_json).encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(got.ids, dtype="<u4").tobytes()
            ends = np.searchsorted(np.array(got.word_ids), np.arange(len(new) + 1)) * 4
            known.update((w, ids[a:b]) for w, a, b in zip(new, ends.tolist(), ends[1:].tolist()))
        if len(known) > RECENT:
            memory[:] = {}, known
        for found in split:
            yield b"".join(map(known.__getitem__, found))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize `docs` (doc_id, text), end each document with `end_id`, cut those longer than `capacity` into pieces.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids. NULL text is empty: only the end id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_words(batch["text"].tolist(), tokenizer_json)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, dtype="<i4")) if keep_ids else row)
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
                       ).mapInPandas(cut, schema)


def dearest_configuration(price: np.ndarray, capacity: int) -> list[int]:
    """The lengths (repeats allowed) that fit into `capacity` and are worth most; price[n] is that of length n."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        worth = best[room - 1::-1] + price[1:room + 1] if room > 1 else best[:1] + price[1:2]
        last[room] = pick = worth.argmax()
        best[room] = worth[pick]
    lengths, room = [], capacity
    while room > 0:
        length = int(last[room]) + 1
        if price[length] > 0:  # room that nothing fills well is left empty
            lengths.append(length)
        room -= length
    return lengths


def fractional_plan(counts: np.ndarray, capacity: int, rounds: int, fall: float = 0.5) -> dict[tuple[int, ...], float]:
    """Solve the linear program: how often to use each configuration, in fractions, for counts[n] pieces of length n.

    The starting price of a length is its share of a sequence, the best price when everything fits exactly, with a
    small bonus for long pieces, which are hard to place late. Each round uses the dearest configuration until one of
    its lengths could be covered by it alone, and prices fall by the share covered (times `fall`, as an exponent).
    Lengths are covered several times over the rounds, so at the end every use is scaled down by the most that any of
    its lengths is covered: no length is used more often than it has pieces.
    """
    share = np.arange(capacity + 1) / capacity
    price = np.where(counts > 0, share * (1 + 0.01 * share), 0.0)
    covered = np.zeros(capacity + 1)
    uses: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(rounds if counts.any() else 0):
        held = dearest_configuration(price, capacity)
        lengths, times = np.unique(held, return_counts=True)
        use = (counts[lengths] / times).min()
        part = times * use / counts[lengths]
        covered[lengths] += part
        price[lengths] *= np.exp(-fall * part)
        uses[tuple(held)] += use
    return {held: use / max(1.0, covered[list(held)].max()) for held, use in uses.items()}


def plan_sequences(counts: np.ndarray, capacity: int, solves: int = 4, rounds: int = 200
                   ) -> list[tuple[tuple[int, ...], int]]:
    """Configurations (lengths in one sequence) and how many sequences use each, for counts[n] pieces of length n.

    A fractional plan is rounded up, the most used configurations first, as far as there are pieces. It is solved
    `solves` times, each time for what is left; best fit places the rest. Where best fit alone needs fewer sequences, as
    it may when few lengths go together, its plan is taken.
    """
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    for _ in range(solves):
        for held, use in sorted(fractional_plan(left, capacity, rounds).items(), key=lambda item: -item[1]):
            lengths, each = np.unique(held, return_counts=True)
            times = min(math.ceil(use), int((left[lengths] // each).min()))
            if times:
                plan.append((held, times))
                left[lengths] -= each * times
    return min(plan + best_fit(left, capacity), best_fit(counts, capacity), key=lambda p: sum(times for _, times in p))


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest pieces first, each where it leaves least room; equal sequences are handled as one."""
    room: dict[int, Counter] = defaultdict(Counter)
    for n in range(capacity, 0, -1):
        left = int(counts[n])
        while left:
            free = min((r for r in room if r >= n), default=None)
            if free is None:
                fit = capacity // n
                if left >= fit:
                    room[capacity - fit * n][(n,) * fit] += left // fit
                if left % fit:
                    room[capacity - left % fit * n][(n,) * (left % fit)] += 1
                break
            held, times = next(iter(room[free].items()))
            used = min(times, left)
            each = min(free // n, left // used)
            room[free][held] -= used
            if not room[free][held]:
                del room[free][held]
                if not room[free]:
                    del room[free]
            room[free - each * n][held + (n,) * each] += used
            left -= each * used
    return [(held, times) for sequences in room.values() for held, times in sequences.items()]


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` of 1 to `capacity`; (doc_id, piece) orders equal lengths.

    Pass a staged table, as it is read several times.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    slots, first = [], 0
    for held, times in plan_sequences(counts, capacity):
        offset = 0
        for n, each in Counter(held).items():
            slots.append((n, first, each, offset, each * times))
            offset += n * each
        first += times
    slots.sort()
    length, sequence, each, offset, places = np.array(slots, dtype=np.int64).reshape(-1, 5).T
    upto = np.cumsum(places)
    begin = np.concatenate(([0], upto))[:-1]
    of_length = np.concatenate(([0], np.cumsum(counts)))[:-1]  # places of all shorter lengths

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = of_length[n.to_numpy()] + rank.to_numpy()
        k = np.searchsorted(upto, at, side="right")
        within = at - begin[k]
        return pd.DataFrame({"sequence_id": sequence[k] + within // each[k],
                             "offset": offset[k] + within % each[k] * length[k]})

    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", "_one", ["doc_id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, F.col("_place.sequence_id"), F.col("_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `docs` has doc_id and text; other columns are ignored. Repeated rows are packed as often as they occur. NULL and
    empty texts are one end id each. An empty table gives no sequences.
    """
    with rows_at_a_time(docs.sparkSession, TEXTS_AT_A_TIME):
        pieces = staged(token_pieces(docs, tokenizer_json, capacity, end_id))
    return place_pieces(pieces, capacity)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer("word_bpe_49k.json"))

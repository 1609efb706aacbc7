"""Secret scan: known credential forms, and strings that pass for random.

Known forms are passwords and keys in assignments, cloud access keys and long hex
strings. Besides them, every long run of letters and digits takes a battery of
randomness tests in the encoding it seems to have: chi-squared for an even use of the
alphabet, a runs test and a serial-correlation test. Runs without a digit also take a test for
letters as frequent as in words. Ordinary words, paths and names fail them. Which p-value counts as a failure is set for each length class, over all
candidates of the corpus, so that few random strings are taken for ordinary ones
(Benjamini-Hochberg). A candidate that does not fail is a secret.

All of it is built from column expressions. Each is linear in the text's length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i)({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: What takes the randomness tests: 20 characters or more, with letters.
RUN = "[A-Za-z0-9+/_-]{20,}"
LEAST_ASSIGNED = 12
#: At most this share of the candidates called ordinary is expected to be random.
FALSE_DISCOVERIES = 0.05
#: Length classes start at these lengths.
LENGTHS = (20, 28, 40, 64, 128)
REDACTED = "[secret]"

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from narrow to wide: the pattern that a string fits and the alphabet.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z]+$", UPPER),
    ("^[a-z]+$", LOWER),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[A-Z0-9]+$", DIGITS + UPPER),
    ("^[a-z0-9]+$", DIGITS + LOWER),
    ("^[A-Za-z0-9]+$", DIGITS + UPPER + LOWER),
    ("^[A-Za-z0-9_-]+$", UPPER + LOWER + DIGITS + "-_"),
    ("", UPPER + LOWER + DIGITS + "+/-_"),
)
#: How frequent each letter from a to z is in Western European languages, in even steps of the logarithm.
FREQUENT = "84679456823768753787744133"
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each number. Sums of blocks keep long arrays affordable."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    starts = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")), lambda b: b * BLOCK)
    before = F.transform(starts, lambda s: total(F.slice(numbers, s + 1, F.lit(BLOCK))))
    return let(
        before,
        lambda sums: let(
            F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
            lambda bases: F.transform(
                numbers,
                lambda _, i: bases[F.floor(i / BLOCK).cast("int")]
                + total(F.slice(numbers, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1)),
            ),
        ),
    )


@dataclass(frozen=True)
class Kind:
    """A form of secret: its pattern, the group that holds the secret, and which of those count."""

    name: str
    pattern: str
    group: int
    counts: Callable[[Column], Column]

    def spans(self, text: Column, order: int) -> Column:
        """The matches that count: an array of (start, order, end, kind) in code points."""

        def located(found: Column) -> Column:
            sizes = F.zip_with(found["gaps"], found["whole"], lambda g, m: F.char_length(g) + F.char_length(m))
            return let(
                running_totals(F.slice(sizes, F.lit(1), F.size(found["whole"]))),
                lambda ends: F.filter(
                    F.transform(
                        found["whole"],
                        lambda m, i: F.struct(
                            (ends[i] - F.char_length(m)).alias("start"),
                            F.lit(order).alias("order"),
                            ends[i].alias("end"),
                            F.lit(self.name).alias("kind"),
                            self.counts(found["held"][i]).alias("counts"),
                        ),
                    ),
                    lambda span: span["counts"],
                ),
            )

        return F.when(text.rlike(self.pattern), let(self._found(text), located))

    def redacted(self, text: Column) -> Column:
        """The text with a placeholder for every secret of this form."""

        def joined(found: Column) -> Column:
            secret = lambda i: F.replace(found["whole"][i], found["held"][i], F.lit(REDACTED))
            kept = F.transform(found["whole"], lambda m, i: F.when(self.counts(found["held"][i]), secret(i)).otherwise(m))
            return F.array_join(F.zip_with(found["gaps"], kept, lambda g, m: F.concat(g, F.coalesce(m, F.lit("")))), "")

        return F.when(text.rlike(self.pattern), let(self._found(text), joined)).otherwise(text)

    def _found(self, text: Column) -> Column:
        """All matches, the text between them and the group that holds the secret."""
        extracted = lambda group: F.regexp_extract_all(text, F.lit(self.pattern), F.lit(group))
        return F.struct(
            extracted(0).alias("whole"), extracted(self.group).alias("held"), F.split(text, self.pattern, -1).alias("gaps")
        )


BASE = (
    Kind("assign", ASSIGN, 2, lambda value: F.char_length(value) >= LEAST_ASSIGNED),
    Kind("access", ACCESS, 0, lambda value: F.lit(True)),
    Kind("hex", HEX, 0, lambda value: F.lit(True)),
)


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _tests(run: Column, alphabet: Column) -> Column:
    """The smallest p-value of the three tests, corrected for taking three."""
    n, k = F.char_length(run).cast("double"), F.char_length(alphabet).cast("double")
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    counts = F.transform(F.split(alphabet, ""), lambda c: n - F.char_length(F.replace(run, c, F.lit(""))))
    chi = total(F.transform(counts, lambda c: c * c)) * k / n - n
    spread = 2 / (9 * (k - 1))
    even = _tail((F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

    def ordered(codes: Column) -> Column:
        size = F.size(codes)
        pairs = F.arrays_zip(
            F.slice(codes, F.lit(1), size - 1).alias("a"), F.slice(codes, F.lit(2), size - 1).alias("b")
        )
        high = total(F.transform(codes, lambda c: F.when(c > 0, 1.0).otherwise(0.0)))
        runs = 1 + total(F.transform(pairs, lambda p: F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0)))
        squares = total(F.transform(codes, lambda c: c * c))
        serial = total(F.transform(pairs, lambda p: p["a"] * p["b"]))

        def z_scores(s: Column) -> Column:
            expected = 2 * s["high"] * (n - s["high"]) / n
            deviation = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
            return F.greatest(F.abs((s["runs"] - 1 - expected) / deviation), F.abs(s["serial"] / s["squares"]) * F.sqrt(n))

        return let(
            F.struct(high.alias("high"), runs.alias("runs"), squares.alias("squares"), serial.alias("serial")), z_scores
        )

    codes = F.transform(F.split(run, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    return F.least(3 * F.least(even, 2 * _tail(let(codes, ordered))), F.lit(1.0))


def _wordlike(run: Column) -> Column:
    """Chance that evenly drawn letters are as frequent ones as those of the run."""
    steps = [int(c) for c in FREQUENT]
    mean = sum(steps) / len(steps)
    deviation = (sum(s * s for s in steps) / len(steps) - mean * mean) ** 0.5
    letters = F.regexp_replace(F.lower(run), "[^a-z]", "")
    total = F.aggregate(F.split(F.translate(letters, LOWER, FREQUENT), ""), F.lit(0), lambda a, c: a + F.ascii(c) - ord("0"))
    n = F.char_length(letters)
    return _tail(F.greatest((total - n * mean) / (F.sqrt(n) * deviation), F.lit(0.0)))


def _surprise(run: Column) -> Column:
    """How far a run is from random: -10 log10 of the p-value, in whole steps from 0 to 300."""
    alphabet = F.coalesce(*(F.when(run.rlike(p), F.lit(a)) if p else F.lit(a) for p, a in ENCODINGS))
    worded = F.when(~run.rlike("[0-9]"), 2 * _wordlike(run))
    p_value = let(F.least(let(alphabet, lambda a: _tests(run, a)), worded), lambda p: p)
    return F.least(F.floor(-10 * F.log10(F.greatest(p_value, F.lit(1e-30)))), F.lit(300)).cast("int")


def _length_class(run: Column) -> Column:
    return F.coalesce(*(F.when(F.char_length(run) >= n, n) for n in reversed(LENGTHS)))


def _has_letters(run: Column) -> Column:
    return run.rlike("[A-Za-z]")


def ordinary_from(docs: DataFrame) -> dict[int, int]:
    """For each length class, the surprise from which a candidate of ``docs`` (text) is ordinary.

    This is the Benjamini-Hochberg step over all candidates. Their surprises are counted in
    whole steps first, so a few hundred counts decide it at any corpus size.
    """
    runs = docs.filter(F.col("text").rlike(RUN)).select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    tested = runs.filter(_has_letters(F.col("run"))).select(_length_class(F.col("run")).alias("length"), _surprise(F.col("run")).alias("surprise"))
    counts = tested.groupBy("length", "surprise").count()
    by_length = Window.partitionBy("length")
    ranked = counts.withColumns({
        "rank": F.sum("count").over(by_length.orderBy(F.desc("surprise"))),
        "all": F.sum("count").over(by_length),
    })
    refused = ranked.filter(F.pow(F.lit(10.0), -F.col("surprise") / 10) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    return dict(map(tuple, refused.groupBy("length").agg(F.min("surprise")).collect()))


def random_strings(ordinary: dict[int, int]) -> Kind:
    """The kind of secret that the randomness tests find, given what ``ordinary_from`` returned."""
    limit = lambda run: F.coalesce(*(F.when(_length_class(run) == n, s) for n, s in ordinary.items()), F.lit(301))
    return Kind("random", RUN, 0, lambda run: F.when(_has_letters(run), _surprise(run) < limit(run)).otherwise(False))


def find_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Return the columns ``keep`` of ``docs`` with base_spans and spans: what was found in each text.

    A span is a struct (start, order, end, kind), in code points, end exclusive. ``base_spans``
    are known forms, ``spans`` also has random strings; both are ordered by start, then
    kind. A null or empty text has none. Every row of ``docs`` comes back, repeated ones too.
    """
    kinds = [*BASE, random_strings(ordinary_from(docs))]
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,counts:boolean>>")
    found = docs.select(*keep, *(F.coalesce(k.spans(F.col("text"), i), none).alias(f"__{k.name}") for i, k in enumerate(kinds)))
    columns = [f"__{k.name}" for k in kinds]
    return found.select(
        *keep, F.sort_array(F.concat(*columns[:-1])).alias("base_spans"), F.sort_array(F.concat(*columns)).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a placeholder for every secret in column text; all rows and columns stay."""
    text = F.col("text")
    for kind in (*BASE, random_strings(ordinary_from(docs))):
        docs = docs.withColumn("text", kind.redacted(text))
    return docs

"""Finds and masks personal data: mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the base spans. Wider patterns give further candidates, on which several
labelers vote: the form, lists of known values, and the words before. Expectation maximisation
over the counted votes estimates how reliable each labeler is, without any labelled text, and a
logistic classifier trained on its verdicts decides which candidates are added.

Only the counts of distinct vote patterns, a few hundred rows at most, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. A run of matching characters is entered at its start only, which keeps the
# scan of very long runs linear and finds the same leftmost matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Shorter numbers, which any text is full of, can't be cards.
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Wider forms: addresses with the signs spelled out, IPv6, cards with other separators, national phones.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]{2,63}+"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z]{2,63}+)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}

# Every match holds one of these; texts without them are not searched for the form.
HOLDS = {"strict_email": ("@",), "strict_phone": ("+",), "wide_email": ("(at)", "[at]"), "wide_ip": (":",)}

# Values that belong to the kind (mail domains, card issuers, area codes) and made-up or public ones.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|de|fr|es|uk|io)$",
    "ip": r"^(?!0|127\.|10\.|192\.168\.|255)",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+|^\(?[2-9][0-9]{2}",
}
UNLIKELY = {
    "email": r"(?i)(noreply|example\.(org|net)$)",
    "ip": r"^(0|127\.|255)",
    "card": r"^[0-9](?:\D?0)+$",
    "phone": r"^\(?[01]",
}
CONTEXT = {
    "email": r"(?i)(e-?mail|contact|write|reach|correo|courriel)\W*(\w+\W+){0,2}$",
    "ip": r"(?i)(\bip\b|address|host|server|client)\W*(\w+\W+){0,2}$",
    "card": r"(?i)(card|visa|master|credit|debit|karte|carte|tarjeta)\W*(\w+\W+){0,2}$",
    "phone": r"(?i)(phone|tel|call|fax|mobile|cell|telefon|whatsapp)\W*(\w+\W+){0,2}$",
}
OTHER_CONTEXT = r"(?i)(version|isbn|order|invoice|serial|sku|release|build)\W*(\w+\W+){0,1}$"
CONTEXT_CHARS = 40
MAX_SHORT = 8
# Matches located together; an array that grows by one element is copied whole each time.
RUN_MATCHES = 200
LABELERS = ("form", "gazetteer", "context")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a number of at most 19 digits has a correct check digit."""
    padded = F.lpad(number, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = reduce(lambda a, b: a + b, (F.substring(doubled if i % 2 == 0 else padded, i, 1).cast("int") for i in range(1, 20)))
    return total % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The number checks that a strict match has to pass."""
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | (F.length(part) == 3) & (part <= "255"))
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & luhn(digits(value))
    return F.length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds, for each named pattern, its leftmost matches: position, text and the characters before.

    The pieces between the matches tell where each match starts, in code points.
    """
    def values(name: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(patterns[name]), F.lit(0))
        if name not in HOLDS:
            return found
        worth = reduce(lambda a, b: a | b, (F.contains(F.col(text), F.lit(sign)) for sign in HOLDS[name]))
        return F.when(worth, found).otherwise(F.array().cast("array<string>"))

    df = df.select("*", *(values(name).alias(f"_v_{name}") for name in patterns))
    df = df.select("*", *(F.when(F.size(f"_v_{name}") > 0, F.split(text, pattern, -1)).alias(f"_p_{name}")
                          for name, pattern in patterns.items()))

    match = "array<struct<start:int,end:int,value:string,before:string>>"

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                       F.right(pair["piece"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["found"], one).alias("found"))

    def run(name: str) -> Callable[[Column], Column]:
        """Some matches in a row, located from where the run before them ends."""
        return lambda i: F.aggregate(F.slice(f"_b_{name}", i * RUN_MATCHES + 1, RUN_MATCHES),
                                     F.struct(F.lit(0).alias("at"), F.array().cast(match).alias("found")), step)

    def moved(run: Column, start: Column) -> Column:
        return F.transform(run["found"], lambda m: F.struct(
            (m["start"] + start).alias("start"), (m["end"] + start).alias("end"), m["value"].alias("value"), m["before"].alias("before")))

    def located(name: str) -> Column:
        starts = F.aggregate(f"_r_{name}", F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")), lambda state, run: F.struct(
            (state["at"] + run["at"]).alias("at"), F.array_append(state["all"], state["at"]).alias("all")), lambda state: state["all"])
        found = F.when(F.size(f"_r_{name}") == 1, F.col(f"_r_{name}")[0]["found"]).otherwise(F.flatten(F.zip_with(f"_r_{name}", starts, moved)))
        return F.coalesce(found, F.array().cast(match))

    df = df.select("*", *(F.when(F.size(f"_v_{name}") > 0, F.zip_with(
        F.slice(f"_p_{name}", 1, F.size(f"_v_{name}")), f"_v_{name}", lambda piece, value: F.struct(piece.alias("piece"), value.alias("value"))))
        .alias(f"_b_{name}") for name in patterns))
    df = df.select("*", *(F.when(F.col(f"_b_{name}").isNotNull(), F.transform(
        F.sequence(F.lit(0), F.floor((F.size(f"_b_{name}") - 1) / RUN_MATCHES).cast("int")), run(name))).alias(f"_r_{name}") for name in patterns))
    kept = [c for c in df.columns if not c.startswith(("_v_", "_p_", "_b_", "_r_"))]
    return df.select(*kept, *(located(name).alias(name) for name in patterns))


def votes(kind: str, strict: bool, match: Column) -> Column:
    """The labelers' votes on a candidate: 1 for personal data, -1 against, 0 for none."""
    value, before = match["value"], match["before"]
    form = F.when(valid(kind, value), 1).otherwise(-1) if strict else F.lit(0)
    if not strict and kind == "card":
        form = F.when(luhn(digits(value)), 1).otherwise(-1)
    listed = F.when(value.rlike(UNLIKELY[kind]), -1).when(value.rlike(KNOWN[kind]), 1).otherwise(0)
    context = F.when(before.rlike(CONTEXT[kind]), 1).when(before.rlike(OTHER_CONTEXT), -1).otherwise(0)
    return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), form.alias("form"),
                    listed.alias("gazetteer"), context.alias("context"))


def ballot(kind: str, strict: bool) -> Callable[[Column], Column]:
    return lambda match: votes(kind, strict, match)


def passes(kind: str) -> Callable[[Column], Column]:
    return lambda match: valid(kind, match["value"])


def labelled(kind: str) -> Callable[[Column], Column]:
    """A span with the mark that replaces it."""
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind}>").alias("mark"))


@dataclass
class SpanModel:
    """Weights of a logistic classifier over the votes, the kind and whether the form is strict."""

    weights: dict[tuple[str, object], float]
    bias: float

    def accepts(self, ballot: Column) -> Column:
        """Whether a candidate with these votes is likelier personal data than not."""
        terms = [F.when(ballot[name] == value, weight).otherwise(0.0) for (name, value), weight in self.weights.items()]
        return reduce(lambda a, b: a + b, terms, F.lit(self.bias)) > 0


def estimate(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability, for each pattern of votes and its count, that it marks personal data.

    Expectation maximisation with one accuracy per labeler; it starts from the majority vote.
    """
    chance = [1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in counts]
    for _ in range(rounds):
        size = sum(n for _, n in counts)
        prior = (sum(p * n for p, (_, n) in zip(chance, counts)) + 1) / (size + 2)
        accuracy = []
        for labeler in range(len(LABELERS)):
            cast = [(p if votes[labeler] > 0 else 1 - p, n) for p, (votes, n) in zip(chance, counts) if votes[labeler]]
            right = (sum(p * n for p, n in cast) + 4) / (sum(n for _, n in cast) + 5)
            accuracy.append(min(max(right, 0.55), 0.99))  # a labeler is never taken to be worse than chance
        odds = [math.log(prior / (1 - prior)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
                for votes, _ in counts]
        chance = [1 / (1 + math.exp(-x)) for x in odds]
    return chance


def train(counts: list[tuple[dict[str, object], int]], steps: int = 400) -> SpanModel:
    """Fit the classifier to the estimated verdicts of all vote patterns."""
    verdicts = estimate([(tuple(ballot[name] for name in LABELERS), n) for ballot, n in counts])
    weights = {(name, value): 0.0 for ballot, _ in counts for name, value in ballot.items()}
    bias, size = 0.0, max(1, sum(math.sqrt(n) for _, n in counts))
    for _ in range(steps):
        slope, slopes = 0.0, dict.fromkeys(weights, 0.0)
        for (ballot, n), verdict in zip(counts, verdicts):
            x = bias + sum(weights[feature] for feature in ballot.items())
            wrong = math.sqrt(n) / size * (1 / (1 + math.exp(-x)) - verdict)
            slope += wrong
            for feature in ballot.items():
                slopes[feature] += wrong
        bias -= 2 * slope
        weights = {feature: w - 2 * (slopes[feature] + 0.001 * w) for feature, w in weights.items()}
    return SpanModel(weights, bias)


def _candidates(docs: DataFrame, text_col: str, keep: Callable[[DataFrame], list[Column]]) -> DataFrame:
    source = docs.select(*keep(docs), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("_text"))
    return matches(source, "_text", {f"strict_{k}": p for k, p in STRICT.items()} | {f"wide_{k}": p for k, p in WIDE.items()})


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Count the votes on all candidates of the documents and train the classifier on them."""
    found = _candidates(docs, text_col, lambda d: [])
    # Short numbers, which any text is full of, are no candidates.
    ballots = F.concat(*(F.transform(F.filter(f"{form}_{kind}", lambda match: F.length(match["value"]) > MAX_SHORT),
                                     ballot(kind, form == "strict"))
                         for kind in KINDS for form in ("strict", "wide")))
    rows = found.select(F.explode(ballots).alias("b")).groupBy("b").count().collect()
    return train(sorted(((ballot.asDict(), count) for ballot, count in rows), key=str))


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text",
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Spans of personal data in each text, one row per row.

    For each kind, ``base_<kind>`` has the strict matches that pass their checks and ``all_<kind>``
    also the candidates that the classifier accepts and that cross no strict match, ordered by
    start. A span has ``start`` and ``end`` (exclusive) in code points. A NULL text has none.
    """
    found = _candidates(docs, text_col, lambda d: [d[id_col], *(d[c] for c in carry)])

    def spans(of: Column) -> Column:
        return F.transform(of, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))

    found = found.select(id_col, *carry, *(f"wide_{kind}" for kind in KINDS), *(
        spans(F.filter(f"strict_{kind}", passes(kind))).alias(f"base_{kind}") for kind in KINDS))

    def added(kind: str) -> Column:
        return spans(F.filter(f"wide_{kind}", lambda m: model.accepts(votes(kind, False, m)) & ~F.exists(
            F.concat(*(F.col(f"base_{k}") for k in KINDS)), lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))))

    return found.select(id_col, *carry, *(f"base_{kind}" for kind in KINDS), *(
        F.when(F.size(f"wide_{kind}") > 0, F.array_sort(F.concat(f"base_{kind}", added(kind)))).otherwise(F.col(f"base_{kind}"))
        .alias(f"all_{kind}") for kind in KINDS))


def mask_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; other columns stay.

    Of spans that overlap, the first keeps its mark and the rest of the others is removed. A NULL text stays NULL.
    """
    # In one struct, no column's name can clash with those of the spans.
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), docs[text_col].alias("text"))
    found = find_personal_data(rows, model, "row", "text")
    marks = F.array_sort(F.concat(*(F.transform(f"all_{kind}", labelled(kind)) for kind in KINDS)))
    found = found.select("row", marks.alias("marks"))
    text = F.col("row")[text_col]

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], span["mark"]).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["parts"], F.concat(between, mark)).alias("parts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("marks", none, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return found.select(*(F.when(F.size("marks") > 0, masked).otherwise(text).alias(c) if c == text_col else F.col("row")[c].alias(c)
                          for c in docs.columns))

"""Personal data in texts: exact patterns, and further spans learned by weak supervision.

Four kinds of spans (email, ip, card, phone) are defined by patterns. For what patterns
alone cannot settle (credentials, phone numbers in national form, identity numbers, names)
three labelers vote on each candidate span: its shape, a gazetteer, and the words before
it. Expectation-maximisation estimates from their agreement how reliable each labeler is,
and the resulting probabilities train a naive Bayes classifier of spans. All work on texts
is done by DataFrame functions; the model is a few dozen weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "national_phone", "identity", "name")
BASE = KINDS[:4]

# Possessive repeats keep matching linear in a text's length. A match of an email or an
# address starts at the start of a run of its characters, or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CARD = "[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Candidates that the labelers judge, all in one pass.
_SECRET = r"(?=[0-9_-]*+[A-Za-z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
_NATIONAL = r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
_IDENTITY = "[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
_NAME = r"(?:Mr|Mrs|Ms|Dr|Prof)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?+"
_CANDIDATE = rf"(?<![A-Za-z0-9+_-])(?:{_IDENTITY}|{_NATIONAL}|{_SECRET}|{_NAME})"

# Characters before a span that the context labeler reads.
CONTEXT = 24
_CUE = r"(?i)(?:passw|token|secret|key|credential|login|phone|tel|call|fax|mail|contact|name|card|address|ssn|id)\W{0,5}$"
_COUNTER_CUE = r"(?i)(?:version|licen[sc]e|isbn|page|section|figure|order|part)\W{0,5}$"
# Openings of credentials and of names.
_GAZETTEER = r"^(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk-|pk_|eyJ|(?:Mr|Mrs|Ms|Dr|Prof)\b)"

_SPAN = "array<struct<start:int,rank:int,end:int,hit:string,before:string>>"


def _spans(text: Column, pattern: str, rank: Column | int, guard: Column, keep) -> Column:
    """Spans of ``pattern`` in texts where ``guard`` holds, if ``keep`` accepts the match.

    Positions follow from the lengths of the matches and of the pieces between them.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        low = F.greatest(start - CONTEXT, F.lit(0))
        span = F.struct(start.alias("start"), (rank(x["hit"]) if callable(rank) else F.lit(rank)).alias("rank"), end.alias("end"),
                        x["hit"].alias("hit"), F.substring(text, low + 1, start - low).alias("before"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNotNull() & keep(x["hit"]), F.concat(a["found"], F.array(span)))
                        .otherwise(a["found"]).alias("found"))
    none = F.array().cast(_SPAN)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda a: a["found"])
    return F.when(guard, found).otherwise(none)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether a number passes the Luhn test: every second digit from the right is doubled."""
    number = F.reverse(_digits(hit))

    def value(place: Column) -> Column:
        doubled = F.substring(number, place, F.lit(1)).cast("int") * (2 - place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(number)), value), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def _pattern_spans(text: Column) -> Column:
    """All spans of the four pattern kinds, in order of start and kind."""
    length = lambda hit: F.length(_digits(hit))
    return F.array_sort(F.concat(
        _spans(text, _EMAIL, 0, F.contains(text, F.lit("@")), lambda hit: F.lit(True)),
        _spans(text, _IP, 1, text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), lambda hit: hit.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        _spans(text, _CARD, 2, text.rlike("[0-9](?:[ -]?[0-9]){13}"),
               lambda hit: F.when(length(hit).between(14, 19), _luhn(hit)).otherwise(False)),
        _spans(text, _PHONE, 3, F.contains(text, F.lit("+")), lambda hit: length(hit).between(10, 15))))


def _candidates(text: Column) -> Column:
    """Spans that may be personal data beyond the pattern kinds."""
    rank = lambda hit: (F.when(hit.rlike(f"^{_IDENTITY}"), 6).when(hit.rlike(f"^{_NATIONAL}"), 5)
                        .when(hit.rlike(f"^{_NAME}"), 7).otherwise(4))
    return _spans(text, _CANDIDATE, rank, text.rlike(_CANDIDATE), lambda hit: F.lit(True))


def _votes(span: Column) -> list[Column]:
    """1 for personal data, -1 against, 0 for no opinion: of shape, gazetteer and context."""
    hit, before = span["hit"], span["before"]
    shape = (F.when((span["rank"] < 4) | hit.rlike("^(?:[0-9a-f]{16,}|[0-9A-Z]{16,})$"), 1)
             .when((span["rank"] == 4) & ~hit.rlike("[0-9][^0-9]+[0-9]"), -1)
             .when(span["rank"].isin(5, 6), 1).otherwise(0))
    return [shape, F.when(hit.rlike(_GAZETTEER), 1).otherwise(0),
            F.when(before.rlike(_COUNTER_CUE), -1).when(before.rlike(_CUE), 1).otherwise(0)]


def _features(span: Column) -> list[Column]:
    """What the classifier sees of a span, as short strings of a few values each."""
    hit = span["hit"]
    letters = F.concat(F.when(hit.rlike("[A-Z]"), "A").otherwise(""), F.when(hit.rlike("[a-z]"), "a").otherwise(""))
    changes = F.length(F.regexp_replace(F.regexp_replace(hit, "[0-9]+", "9"), "[^9]+", ""))
    return [F.concat(F.lit("kind "), span["rank"].cast("string"), letters),
            F.concat(F.lit("digit runs "), F.least(changes, F.lit(4)).cast("string")),
            F.concat(F.lit("before "), F.substring(F.regexp_replace(F.reverse(span["before"]), "[A-Za-z]", "a"), 1, 1)),
            F.concat(F.lit("votes "), F.concat_ws(",", *(v.cast("string") for v in _votes(span))))]


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier and, for reports, each labeler's estimated reliability."""

    prior: float
    weights: dict[str, float]
    reliability: dict[str, float]

    def probability(self, span: Column) -> Column:
        """Probability that a span is personal data."""
        score = F.lit(self.prior)
        if self.weights:
            table = F.create_map(*(F.lit(x) for item in self.weights.items() for x in item))
            for feature in _features(span):
                score = score + F.coalesce(F.element_at(table, feature), F.lit(0.0))
        return 1 / (1 + F.exp(-score))


def _expectations(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[dict[tuple[int, ...], float], list[float]]:
    """Probability of personal data for each pattern of votes, and each labeler's reliability.

    Labelers are taken as independent given the truth. Half a vote of each kind is added,
    in line with the vote's meaning, so unused votes keep a sensible weight.
    """
    truth = {v: 1 / (1 + math.exp(-2.0 * sum(v))) for v in patterns}
    labelers = range(len(next(iter(patterns), ())))
    reliability = [0.5 for _ in labelers]
    for _ in range(rounds):
        weight = [sum(n * (truth[v] if y else 1 - truth[v]) for v, n in patterns.items()) + 1 for y in (0, 1)]
        chance = [[{vote: (sum(n * (truth[v] if y else 1 - truth[v]) for v, n in patterns.items() if v[k] == vote)
                           + (0.5 if vote != (-1 if y else 1) else 0.05)) for vote in (-1, 0, 1)} for y in (0, 1)] for k in labelers]
        for k in labelers:
            for y in (0, 1):
                total = sum(chance[k][y].values())
                chance[k][y] = {vote: c / total for vote, c in chance[k][y].items()}
            yes, no = chance[k][1][1] * weight[1], chance[k][0][1] * weight[0]
            reliability[k] = yes / (yes + no)
        truth = {v: 1 / (1 + math.exp(min(500.0, math.log(weight[0] / weight[1]) + sum(
            math.log(chance[k][0][v[k]] / chance[k][1][v[k]]) for k in labelers)))) for v in patterns}
    return truth, reliability


def fit_spans(docs: DataFrame, text: str = "text") -> SpanModel:
    """Learn the span classifier from all texts of ``docs``, without labels.

    Spark counts the spans by votes and features; only these counts, whose number depends
    on the labelers and not on the texts, reach the driver.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    span = F.col("span")
    counts = (docs.select(F.explode(F.concat(_pattern_spans(whole), _candidates(whole))).alias("span"))
              .select(F.array(*_votes(span)).alias("votes"), F.array(*_features(span)).alias("features"))
              .groupBy("votes", "features").count().collect())
    patterns: dict[tuple[int, ...], int] = {}
    for row in counts:
        patterns[tuple(row.votes)] = patterns.get(tuple(row.votes), 0) + row["count"]
    truth, reliability = _expectations(patterns)
    yes: dict[str, float] = {}
    no: dict[str, float] = {}
    for row in counts:
        p = truth[tuple(row.votes)]
        for feature in ("", *row.features):
            yes[feature] = yes.get(feature, 0.0) + p * row["count"]
            no[feature] = no.get(feature, 0.0) + (1 - p) * row["count"]
    if not counts:
        return SpanModel(0.0, {}, {})
    prior = math.log((yes[""] + 1) / (no[""] + 1))
    weights = {f: math.log((yes[f] + 0.5) / (no[f] + 0.5)) - prior for f in yes if f}
    return SpanModel(prior, weights, dict(zip(("shape", "gazetteer", "context"), reliability)))


def personal_spans(text: str | Column, model: SpanModel, threshold: float = 0.9) -> Column:
    """array<struct<start, rank, end, hit, before>> of personal data, by start and kind.

    All spans of the pattern kinds are listed; candidates are added if the model gives them
    at least ``threshold`` and they overlap no pattern span. Positions count code points,
    ``end`` is exclusive, ``rank`` is the place in ``KINDS``. Null and empty texts have none.
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    both = F.struct(_pattern_spans(whole).alias("base"), _candidates(whole).alias("more"))
    # One-element array: names the two span lists once, so neither is searched for twice.
    merged = F.transform(F.array(both), lambda b: F.array_sort(F.concat(b["base"], F.filter(
        b["more"], lambda s: ~F.exists(b["base"], lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
        & (model.probability(s) >= threshold)))))
    return merged[0]


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in [EMAIL]; overlapping spans become one."""
    kinds = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(a: Column, s: Column) -> Column:
        added = F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(kinds, s["rank"]))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= a["at"], added).otherwise(a["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null texts stay null."""
    model = fit_spans(docs, text)
    found = docs.withColumn("__spans", personal_spans(text, model))
    return found.withColumn(text, masked(F.col(text), F.col("__spans"))).drop("__spans")

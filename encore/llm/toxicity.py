"""Toxicity by a weighted pattern grammar over clauses.

Words are first mapped to roles: insult, threat, target (the person spoken
to), negation and reported speech.  A small weighted automaton then reads the
roles of a clause in order.  An insult counts for more next to a target and for
less when negated or reported; a threat only counts with a target.  Scores
therefore rest on clauses, not on isolated words.

Insults are learned from labelled documents, as words or as stems that endings
can follow; the other roles are closed classes and listed here.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import let, stored

# Closed classes in English, German, French and Spanish.
ROLES = {
    "target": "you your yours u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros",
    "negation": "not no never isn't aren't wasn't don't doesn't without nicht kein keine nie ohne pas jamais sans ni nunca sin",
    "report": "said says say called calls quoted wrote claimed sagte sagt nannte schrieb dit disait écrit appelé dijo dice llamó escribió",
    "threat": "kill hurt destroy strangle stab beat töten umbringen schlagen tuer frapper détruire matar golpear destruir",
}
ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}

# Factors by which a role that was read earlier in the clause changes a match.
FACTORS = {"target": 1.25, "negation": 0.35, "report": 0.35}
THREAT_WEIGHT = 6.0
STEM_LENGTHS = range(4, 8)
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")


def learn_insults(
    labelled: DataFrame,
    sample: int = 6000,
    min_contexts: int = 5,
    min_log_odds: float = 3.5,
    max_clean_share: float = 0.03,
) -> tuple[dict[str, float], float]:
    """(weights of words and of stems marked `*`, log-odds of any document).

    `labelled` has doc_id, text and toxic.  At most about `sample` documents of
    each label are used, spread evenly by a hash of the id.  An entry must
    occur after several different words, so that copies of one toxic document
    don't make all its words insults.  The bounded sample bounds the entries.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int"))
    counts = {r["toxic"]: r["count"] for r in labelled.select("toxic").groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    prior = math.log((toxic + 1) / (clean + 1))
    if not toxic:
        return {}, prior
    step = F.when(F.col("toxic") == 1, max(1, toxic // sample)).otherwise(max(1, clean // sample))
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = let(
        words, lambda all_: F.transform(all_, lambda w, i: F.struct(w.alias("word"), F.get(all_, i - 1).alias("before")))
    )
    tokens = stored(
        labelled.where(F.pmod(F.xxhash64("doc_id"), step) == 0)
        .select("toxic", F.explode_outer(pairs).alias("pair"))
        .select("toxic", "pair.*")
        .where("length(word) >= 3")
        .groupBy("toxic", "word", "before")
        .count()
    )
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    entries = tokens.select("*", F.explode(F.array_compact(F.array("word", *stems))).alias("entry"))
    totals = {r["toxic"]: r["n"] for r in tokens.groupBy("toxic").agg(F.sum("count").alias("n")).collect()}
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    in_toxic, in_clean = F.sum(F.col("count") * F.col("toxic")), F.sum(F.col("count") * (1 - F.col("toxic")))
    odds = F.log((F.col("in_toxic") + 0.5) / (ones + 1)) - F.log((F.col("in_clean") + 0.5) / (zeros + 1))
    found = (
        entries.groupBy("entry")
        .agg(in_toxic.alias("in_toxic"), in_clean.alias("in_clean"), F.count_if(F.col("toxic") == 1).alias("contexts"))
        .withColumn("odds", odds)
        .where((F.col("contexts") >= min_contexts) & (F.col("odds") >= min_log_odds))
        .where(F.col("in_clean") <= max_clean_share * F.col("in_toxic"))
        .collect()
    )
    # of stems that find the same words, the longest is the most exact
    contexts = {r["entry"]: r["contexts"] for r in found}

    def is_exact(entry: str) -> bool:
        stem = entry.rstrip("*")
        return not entry.endswith("*") or not any(
            n >= 0.95 * contexts[entry] for other, n in contexts.items() if other != entry and other.startswith(stem)
        )

    return {r["entry"]: r["odds"] for r in found if is_exact(r["entry"])}, prior


@lru_cache(maxsize=2)
def finder(entries: tuple[str, ...]):
    """Automaton that finds the entries in lower-cased text."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry in (*entries, *ROLES["threat"].split()):
        automaton.add_word(entry.rstrip("*"), entry.rstrip("*"))
    automaton.make_automaton()
    return automaton


def clause_weight(words: list[str], insults: dict[str, float]) -> float:
    """Weight of a clause: the automaton's total over its words, read in order."""
    state = dict.fromkeys(FACTORS, False)
    addressed = any(ROLE_OF.get(w) == "target" for w in words)
    total = 0.0
    for word in words:
        role = ROLE_OF.get(word)
        weight = insults.get(word) or max((insults.get(f"{word[:n]}*", 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
        if role == "threat" and addressed:
            weight = max(weight, THREAT_WEIGHT)
        if weight:
            state["target"] = addressed
            total += weight * math.prod(FACTORS[r] for r, seen in state.items() if seen)
            state["negation"] = False  # a negation reaches one match
        elif role in state:
            state[role] = True
    return total


def toxicity_score(insults: dict[str, float], prior: float) -> Column:
    """Probability-like score of the column `text`; null and empty texts get the base rate."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton = finder(tuple(sorted(insults)))

        def one(text):
            text = (text or "").lower()
            total, done = prior, -1
            for end, match in automaton.iter(text):
                begin = end - len(match) + 1
                if begin <= done or (begin and text[begin - 1].isalpha()):
                    continue  # in a clause that is scored already, or inside a word
                before = max(text.rfind(c, max(done, 0), begin) for c in ".!?;:\n")
                after = CLAUSE_END.search(text, end)
                done = after.start() if after else len(text)
                total += clause_weight(WORD.findall(text[before + 1 : done]), insults)
            return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))

        return texts.map(one)

    return score(F.col("text"))

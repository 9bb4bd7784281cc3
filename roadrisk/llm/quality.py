"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.text import SPACES, words

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese,
#: Dutch, Polish, Czech, Swedish, Danish, Finnish, Hungarian, Romanian, Turkish,
#: Indonesian, Vietnamese and Swahili, a line each.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with his they be at one have this from or had by "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden "
    "le la les de des et un une du est en que qui dans pour pas au sur plus par avec ce il "
    "el los las del y se por con para su al lo como más pero sus "
    "il di che non per una sono della gli nel alla anche più "
    "os do da em um uma não dos mais das foi ao pelo "
    "het een van dat niet op te zijn voor met ook aan "
    "nie na się jest do że jak od przez jego dla oraz "
    "se je že ve pro jako byl ale by jsou "
    "och att som på av med den till inte det för var "
    "og af til ikke der har han "
    "ja on ei että oli se hän mutta ovat kun "
    "az és hogy nem egy volt csak meg ez "
    "și nu la cu care din pe sunt mai au "
    "ve bir bu için ile da daha olarak gibi çok "
    "yang dan di ini itu dengan untuk dari pada adalah "
    "là của và có trong không được cho người những "
    "ya na wa kwa ni katika za la kama hii"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure per unit (``metric / per``) must lie between two bounds, ends included."""

    metric: str
    per: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", "one", least=50, most=1_000_000),
    Rule("word_chars", "n_words", least=2, most=15),
    Rule("n_symbols", "n_words", most=0.1),
    Rule("n_usual_words", "n_words", least=0.05),
    Rule("n_dup_lines", "n_lines", most=0.5),
    Rule("n_repeat_words", "n_words", most=0.5),
)


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds; a measure per nothing counts as zero."""
    kept = F.lit(True)
    for rule in rules:
        value = F.coalesce(F.try_divide(F.col(rule.metric).cast("double"), F.col(rule.per)), F.lit(0.0))
        if rule.least is not None:
            kept = kept & (value >= rule.least)
        if rule.most is not None:
            kept = kept & (value <= rule.most)
    return kept


# Position in the low bits, hash in the high bits: sorting such numbers brings
# equal windows together without losing where they stand.
_POSITION_BITS = 28

_METRICS = rf"""
    one: 1L
    word_chars: cast(char_length(regexp_replace(_text, r'{SPACES}', '')) as bigint)
    n_symbols: cast(regexp_count(_text, r'[#*$%&|<>]') as bigint)
    _lines: filter(split(_text, '\n'), line -> line rlike r'[^\x20\x09-\x0D]')
    n_lines: cast(size(_lines) as bigint)
    n_dup_lines: cast(size(_lines) - size(array_distinct(_lines)) as bigint)
    n_words: cast(size(_words) as bigint)
    n_stop_words: cast(size(filter(_words, w -> w in (_stop_words_))) as bigint)
    n_usual_words: if(2 * regexp_count(_text, r'[\p{{L}}&&\P{{IsLatin}}]') > word_chars, n_words, n_stop_words)
    _windows: transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))
    _order: if(size(array_distinct(_windows)) = size(_windows), array(), sort_array(transform(_windows, (h, i) -> shiftleft(h, {_POSITION_BITS}) | i)))
    _order: transform(_order, p -> cast(p & {(1 << _POSITION_BITS) - 1} as int))
    _repeats: sort_array(filter(_order, (p, i) -> coalesce(get(_windows, p) = get(_windows, get(_order, i - 1)), false) or coalesce(get(_windows, p) = get(_windows, get(_order, i + 1)), false)))
    n_repeat_words: aggregate(transform(_repeats, (p, i) -> coalesce(least(get(_repeats, i + 1) - p, 3), 3)), 0L, (total, n) -> total + n)
"""


def quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with its measures: words, their characters, symbols, lines,
    repeated lines, stop words, and words that stand in a window of three words
    found more than once. A null text has none. Usual words are the stop words or,
    where most characters are letters of a script without such a list, all words. Columns of the input that bear
    a measure's name are replaced."""
    out = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn("_words", words(F.col("_text")))
    stop_words = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    for line in _METRICS.strip().splitlines():
        name, expression = line.strip().split(": ", 1)
        out = out.withColumn(name, F.expr(expression.replace("_stop_words_", stop_words)))
    return out.drop("_text", "_words", "_lines", "_windows", "_order", "_repeats")


def score_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures and ``kept``, the verdict of all rules."""
    return quality_metrics(docs, text_col).withColumn("kept", verdict(rules)).drop("one")

"""Lexicon-based sentiment scoring for Portuguese financial headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from tickerlake.functions.binding import let
from tickerlake.functions.text import normalise_title

# Sentiment terms by weight. Verbs are in the third person singular and plural, as in headlines.
LEXICON = {
    1.0: (
        "sobe, sobem, avança, avançam, salta, saltam, dispara, disparam, valoriza, valorizam, "
        "lucra, lucram, supera, superam, cresce, crescem, em alta, bate recorde, renova máxima, "
        "reverte prejuízo"
    ),
    0.5: (
        "ganha, ganham, rende, rendem, capta, captam, amplia, ampliam, lança, lançam, eleva, "
        "elevam, recupera, recuperam, melhora, melhoram, dividendos, prêmio, recompra, otimismo, "
        "assina acordo, corrige falha"
    ),
    -0.25: "cautela, alerta, incerteza, risco, riscos",
    -0.5: (
        "desacelera, desaceleram, pressiona, pressionam, suspende, suspendem, corta, cortam, "
        "piora, pioram, dívida, falha, multa, greve, seca, testa suporte"
    ),
    -1.0: (
        "cai, caem, recua, recuam, cede, cedem, despenca, despencam, desaba, desabam, tomba, "
        "tombam, perde, perdem, rebaixa, rebaixam, em baixa, em queda, prejuízo, fraude, calote, "
        "falência, renova mínima, recuperação judicial"
    ),
}
NEGATORS = ("não", "nem", "nunca", "sem")

_WEIGHTS = {
    term: weight for weight, terms in LEXICON.items() for term in terms.split(", ")
}
_NEGATION = rf"(?:{'|'.join(NEGATORS)}) (?:\p{{L}}+ )??"
_CUE = rf"(?<!\p{{L}})(?:{_NEGATION})?(?:{'|'.join(_WEIGHTS)})(?!\p{{L}})"
# A conjunction starts a new clause when followed by a ticker, optionally preceded by the company
# name. An "e" ("and") between two tickers is a list separator, not a clause boundary.
_CLAUSE_BREAK = (
    r"(?:;|\h(?iu:mas|enquanto|já)|(?<![A-Z][0-9]{1,2}\)?)\h[eE])\h++"
    r"(?=(?:\p{Lu}\H*+\h++){0,3}\(?[A-Z]{4,}+[0-9])"
)


def extract_ticker_clauses(title: Column | str, ticker: Column) -> Column:
    """Return the title's clauses that contain the ticker as a whole token, joined by semicolons."""

    def contains_ticker(clause: Column) -> Column:
        return array_contains(split(clause, "[^A-Za-z0-9]+"), ticker)

    return array_join(F.filter(split(title, _CLAUSE_BREAK), contains_ticker), "; ")


def tone(title: Column | str) -> Column:
    """Sum the weights of a title's sentiment terms, clamped to [-1, 1]. Return 0 if none match.

    A negator directly before a term, or one word earlier, flips the sign of its weight.
    """
    weights = map_from_arrays(lit(list(_WEIGHTS)), lit(list(_WEIGHTS.values())))

    def add_weight(acc: Column, phrase: Column) -> Column:
        return acc + let(
            regexp_replace(phrase, rf"\A{_NEGATION}(?=(?:{'|'.join(_WEIGHTS)})\z)", ""),
            lambda term: when(term == phrase, weights[term]).otherwise(-weights[term]),
        )

    phrases = regexp_extract_all(normalise_title(title), lit(_CUE), 0)
    score = coalesce(aggregate(phrases, lit(0.0), add_weight), lit(0.0))
    return greatest(lit(-1.0), least(lit(1.0), score))

"""Word tokenisation and stop word lists."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Function words expected in any natural prose: articles, prepositions, conjunctions and auxiliaries.
_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les ne par pas pour que qui sur un une à",
}
STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)

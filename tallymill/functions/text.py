"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, split

# Unicode letters, Unicode numbers and the underscore. Java's \w would cover ASCII only.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def words(text: Column | str) -> Column:
    """Extract maximal runs of word characters as an array, without case folding or normalization."""
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize like `words`, but keep the empty tokens from leading and trailing delimiters."""
    return split(text, f"[^{WORD_CHARACTERS}]+")

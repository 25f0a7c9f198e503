"""URL parsing expressions. A null URL, or one without `://`, has an empty host and path."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.llm.words import null_to_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`, lowercasing only A-Z."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)

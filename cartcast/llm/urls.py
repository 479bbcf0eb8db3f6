"""URL parsing helpers. Each returns an empty string if the URL is null or has no '://'."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column | str) -> Column:
    """Extract the host, from the first '://' up to '/', '?' or '#', lowercasing ASCII letters."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'."""
    return _part(url, 2)


def query(url: Column | str) -> Column:
    """Extract the query string up to '#', including the leading '?'."""
    return _part(url, 3)


def _part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))

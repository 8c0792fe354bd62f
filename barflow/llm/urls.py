"""Column expressions for parsing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
    when,
)

from barflow.llm.text import or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 2)


def url_key(url: Column | str) -> Column:
    """A sort key that keeps a site together: ``https://www.Example.org/a?b#c`` gives ``org,example)/a?b``.

    Anything without a host is its own key.
    """
    host, path = extract_host(url), extract_path(url)
    labels = reverse(
        split(regexp_replace(host, r"^.*@(www\.)?|^www\.|:[0-9]*$", ""), r"\.")
    )
    port = regexp_extract(host, r":(?!80$|443$)[0-9]+$", 0)
    path_and_query = concat(
        when(path == "", "/").otherwise(path),
        regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 3),
    )
    return when(host == "", or_empty(url)).otherwise(
        concat(array_join(labels, ","), port, lit(")"), path_and_query)
    )

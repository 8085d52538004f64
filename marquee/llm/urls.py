"""Taking URLs apart, and finding the ones that a page declares to be its other addresses. Built-in expressions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"
# Comments and scripts are matched too, so that tags inside them are passed over.
_LINK_AND_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; empty if there is none."""
    return translate(
        coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def normalise_url(url: Column) -> Column:
    """One spelling for the URLs that name the same resource; null for one without a host.

    It ignores the scheme, a user name, the usual ports, a dot after the host, tracking parameters and the fragment.
    """
    host = regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:(80|443)?)?\z", "")
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    parameters = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(
            parameters,
            lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
        ),
        "&",
    )
    return when(
        host != "",
        concat_ws("?", concat(lit("https://"), host, path), nullif(query, lit(""))),
    )


def _remove_dot_segments(path: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        up = regexp_replace(kept, r"/[^/]*\z", "")
        return (
            when(segment == "..", up)
            .when(segment == ".", kept)
            .otherwise(concat(kept, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    return when(path == "", path).otherwise(aggregate(segments, lit(""), step))


def resolve_url(base: Column, reference: Column) -> Column:
    """The URL that a link on the page at ``base`` leads to."""
    path, rest = regexp_extract(reference, r"^[^?#]*", 0), regexp_extract(
        reference, r"(?s)[?#].*", 0
    )
    folder = concat(regexp_replace(extract_path(base), r"/[^/]*\z", ""), lit("/"))
    whole_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(folder, path))
    )
    scheme = regexp_extract(base, r"(?s)^(.*?:)//", 1)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .when(reference.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base),
                _remove_dot_segments(whole_path),
                rest,
            )
        )
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _extract_declared_reference(tag: Column) -> Column:
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    refresh = regexp_extract(
        _extract_attribute(tag, "content"),
        r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
        1,
    )
    reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh
    )
    return btrim(replace(reference, lit("&amp;"), lit("&")), lit(" \t\r\n"))


def extract_declared_references(html: Column) -> Column:
    """The targets of a page's canonical links and refresh redirects, as they are written."""
    tags = F.filter(
        regexp_extract_all(html, lit(_LINK_AND_META_TAG_PATTERN), 1),
        lambda tag: tag != "",
    )
    return F.filter(
        transform(tags, _extract_declared_reference), lambda reference: reference != ""
    )

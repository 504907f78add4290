"""Detect and remove API credentials carried in request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A query parameter named api_key (any case), before any fragment.
_HAS_API_KEY = r"(?i)^[^#]*\?([^#]*&)?api_key(=|&|#|$)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_api_key(url) -> Column:
    """True when the URL's query string holds an ``api_key`` parameter."""
    return _col(url).rlike(_HAS_API_KEY)


def strip_api_key(url) -> Column:
    """The URL with every ``api_key`` query parameter removed."""
    u = _col(url)
    # a parameter after the first one
    u = F.regexp_replace(u, r"(?i)&api_key(=[^&#]*)?(?=[&#]|$)", "")
    # the first parameter, followed by others
    u = F.regexp_replace(u, r"(?i)\?api_key(=[^&#]*)?&", "?")
    # the only parameter
    u = F.regexp_replace(u, r"(?i)\?api_key(=[^&#]*)?(?=#|$)", "")
    return u


_KEY = r"""api_key=[^&#"\\\s]*+"""
# In one pass from the left: a key after "&" goes with it; keys after "?" go with the "&" behind them, else with the "?".
_PURGED = rf"(?i)&{_KEY}|(\?){_KEY}(?:&{_KEY})*+&|\?{_KEY}(?:&{_KEY})*+"


def purge_api_keys(text) -> Column:
    """Any text without the API keys of URLs in it; all else stays."""
    return F.regexp_replace(_col(text), _PURGED, "$1")


def purge_api_keys_bytes(value) -> Column:
    """As ``purge_api_keys`` for bytes, which need not be valid UTF-8: read as
    Latin-1, every byte is one character and comes back unchanged."""
    return F.encode(purge_api_keys(F.decode(_col(value), "ISO-8859-1")), "ISO-8859-1")

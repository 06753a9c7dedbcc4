"""String expressions for names, URLs, base64 and XML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_NAME = "concat_ws(' ', other_names, last_name)"

_URL_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/?#\\:]*)"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that non-ASCII characters cannot end up matching an ASCII pattern."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: str) -> str:
    """Return the lowercase host of a URL, or null. Unlike ``parse_url``, this tolerates any path."""
    return f"nullif(lower(regexp_extract({url}, r'{_URL_HOST}', 1)), '')"


def is_base64(text: str) -> str:
    """Check whether the text is padded standard base64 without whitespace."""
    return rf"(octet_length({text}) % 4 = 0 AND {text} RLIKE r'^[A-Za-z0-9+/]*+={{0,2}}\z')"


def deterministic_uuid(seed: str) -> str:
    """Format the MD5 hash of the seed as a UUID, so that reruns produce the same identifier."""
    return f"regexp_replace(md5({seed}), '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})', '$1-$2-$3-$4-$5')"


def xml_element(tag: str, value: str) -> str:
    """Wrap the escaped value in an XML element, or return null if the value is null or empty."""
    text = f"nullif(CAST({value} AS STRING), '')"
    escaped = (
        f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    return f"concat('<{tag}>', {escaped}, '</{tag}>')"


def xml_parent(tag: str, *children: str) -> str:
    """Wrap the non-null children, each an element or an array of elements, in a parent XML element."""
    return f"concat_ws('', '<{tag}>', {', '.join(children)}, '</{tag}>')"

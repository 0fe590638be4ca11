"""Synthetic labelled findings to bootstrap the secret classifier until reviewed data is available.

Examples follow the public formats of credentials and common false positives. Every value is derived
from a hash of the row id, so none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.llm.secret_features import DICTIONARY, ISSUER_PREFIXES

_SECRET_PREFIXES = (
    'token = "',
    "API_KEY=",
    'password: "',
    "client_secret: ",
    "Authorization: Bearer ",
    "the access key is ",
    '"auth": "',
    "DB_PASSWORD='",
    "secret ",
)
_PASSWORD_PREFIXES = ('password: "', "DB_PASSWORD='", "client_secret: ", "API_KEY=")
_CUE_MENTION_PREFIXES = (
    "a key ",
    "the secret is ",
    "auth: ",
    'credentials: "',
    "keys = ",
    "token ",
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request id ",
    '"etag": "',
    "md5=",
    "revision ",
)
_NEUTRAL_PREFIXES = (
    "",
    "and then it was ",
    "see also ",
    'value = "',
    "as follows:\n",
    "| ",
    "name: ",
)
_URL_PREFIXES = ("postgres://app:", "https://deploy:", "amqp://guest:")
_SUFFIXES = ("", '"', '" and so on', "\n", ". The next", "', ")
_PATHS = (
    "",
    "web",
    "crawl/part-7",
    "src/main.py",
    "config/prod.yml",
    ".env",
    "tests/test_login.py",
    "docs/guide.md",
)


def starter_findings(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    issuer_token = F.concat(
        _random_choice(ISSUER_PREFIXES, "prefix"), _random_text(16, 40)
    )
    access_key = F.concat(F.lit("AKIA"), F.upper(_random_text(16, 16)))
    jwt = F.concat_ws(
        ".", F.concat(F.lit("eyJ"), _random_text(17, 33)), _random_text(60, 80)
    )
    private_key = F.format_string(
        "-----BEGIN %1$sPRIVATE KEY-----\n%2$s\n-----END %1$sPRIVATE KEY-----",
        _random_choice(("", "RSA ", "EC ", "OPENSSH ", "ENCRYPTED "), "kind"),
        F.repeat(_random_text(12, 64), _random_choice((1, 1, 2, 4, 26), "lines")),
    )
    password = F.concat(
        _random_text(7, 15), _random_choice(("!", "#", "9", "%2", "?"), "mark")
    )
    digest = F.substring(
        _random_digest("hex"), 1, _random_choice((32, 40, 40, 64), "size")
    )
    hex_string = F.when(_random_int(0, 3, "case") == 0, F.upper(digest)).otherwise(
        digest
    )
    digits = F.substring(
        F.translate(_random_digest("digits"), "abcdef", ""),
        1,
        _random_int(16, 24, "size"),
    )
    uuid_pattern = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    uuid = F.regexp_replace(_random_digest("id"), uuid_pattern, "$1-$2-$3-$4-$5")
    words = [_random_choice(DICTIONARY, f"word {i}") for i in range(3)]
    number = _random_int(1, 2030, "number").cast("string")
    camel_case = F.concat(words[0], F.initcap(words[1]), F.initcap(words[2]))
    non_dictionary_word = F.concat(
        F.lower(F.regexp_replace(_random_text(16, 30), r"\d", "")), number
    )
    letters = F.lower(F.translate(_random_text(8, 14), "0123456789", "aeiouaeiou"))
    hyphenated_word = F.concat_ws(
        "-", _random_choice(("19th", "3d", "well", "non", "same"), "part"), letters
    )
    year_range = F.concat_ws(
        "-", _random_int(1900, 2030, "from"), _random_int(1900, 2030, "until")
    )
    prose_token = F.array(letters, hyphenated_word, hyphenated_word, year_range)[
        _random_int(0, 3, "wording")
    ]
    placeholder = F.concat_ws("_", F.lit("your"), words[0], F.lit("here"))
    mask = F.repeat(_random_choice("x0*X", "x"), 20)
    masked_token = F.concat(_random_choice(("", *ISSUER_PREFIXES), "prefix"), mask)
    variable_reference = F.printf(
        _random_choice(("${%s}", "<%s>", "os.environ[%s", "load_%s()"), "form"),
        words[0],
    )

    mixed_prefixes = _SECRET_PREFIXES + _NEUTRAL_PREFIXES
    benign_prefixes = _DIGEST_PREFIXES + _NEUTRAL_PREFIXES
    templates = [
        (True, issuer_token, mixed_prefixes),
        (True, access_key, mixed_prefixes),
        (True, jwt, mixed_prefixes),
        (True, private_key, mixed_prefixes),
        (True, hex_string, _SECRET_PREFIXES),
        (True, uuid, _SECRET_PREFIXES),
        (True, _random_text(20, 64), _SECRET_PREFIXES),
        (True, password, _SECRET_PREFIXES + _URL_PREFIXES),
        (True, letters, _PASSWORD_PREFIXES),
        (False, prose_token, _CUE_MENTION_PREFIXES),
        (False, hex_string, benign_prefixes),
        (False, uuid, benign_prefixes),
        (False, _random_text(16, 80), benign_prefixes),
        (False, digits, benign_prefixes),
        (False, non_dictionary_word, benign_prefixes),
        (False, camel_case, mixed_prefixes),
        (False, F.concat_ws("-", *words, number), mixed_prefixes),
        (False, F.concat_ws("/", words[0], number, *words[1:]), mixed_prefixes),
        (
            False,
            F.when(number < "5", F.upper(placeholder)).otherwise(placeholder),
            mixed_prefixes,
        ),
        (False, masked_token, mixed_prefixes),
        (False, variable_reference, _SECRET_PREFIXES + _URL_PREFIXES),
        (False, F.concat(*words[:2]), _SECRET_PREFIXES + _URL_PREFIXES),
    ]
    examples = [
        F.struct(
            value.alias("value"),
            _random_choice(prefixes, "before").alias("before"),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, prefixes in templates
    ]
    finding = F.array(*examples)[(F.col("id") % len(templates)).cast("int")].alias(
        "finding"
    )
    is_in_url = F.col("before").isin(*_URL_PREFIXES)
    suffix = F.when(is_in_url, "@db/main").otherwise(_random_choice(_SUFFIXES, "end"))
    return (
        spark.range(count, numPartitions=1)
        .select("id", F.inline(F.array(finding)))
        .withColumns({"after": suffix, "path": _random_choice(_PATHS, "path")})
        .select("value", "before", "after", "path", "is_secret")
    )


def _random_int(low: int, high: int, salt: str) -> Column:
    return (low + F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low + 1))).cast(
        "int"
    )


def _random_choice(options: Sequence, salt: str) -> Column:
    return F.lit(list(options))[_random_int(0, len(options) - 1, salt)]


def _random_digest(salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 512)


def _random_text(min_length: int, max_length: int) -> Column:
    alphanumeric = F.translate(F.base64(F.unhex(_random_digest("text"))), "+/=\r\n", "")
    return F.substring(alphanumeric, 1, _random_int(min_length, max_length, "size"))

"""Regex patterns for candidate secrets, and the features a random forest uses to classify them.

A *finding* is a struct of the candidate's ``value``, the text ``before`` and ``after`` it, and the
``path`` of its document. Everything here is a built-in Spark expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

# Candidate formats: a private key block, a JWT, a long token with a digit or an inner capital,
# an AWS access key, and a password inside a URL.
# A key block may have header lines, and its newlines are escaped inside a JSON string.
_KEY_LABEL = "[A-Z ]*PRIVATE KEY(?: BLOCK)?"
_KEY_BODY = r"(?:[\w+/=\s\\:,.()]++|-(?!-))*+"
_KEY_BLOCK = rf"-----BEGIN {_KEY_LABEL}-----{_KEY_BODY}-----END {_KEY_LABEL}-----"
_WEB_TOKEN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
_LONG_TOKEN = r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2}(?!\w)"
_ACCESS_KEY = r"AKIA[A-Z]{16}"
_URL_PASSWORD = r"(?<=:)[^\s:/@]{6,}+(?=@)"

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY = (
    "access account admin application buffer build cache change client config connect content "
    "controller create data default demo dummy enter error example factory fake field file handler "
    "here image index input insert key list manager message model module name none null number "
    "object output page password placeholder project public redacted release replace report "
    "request response result sample secret server service session string system table test token "
    "type update user value version window xxxx your"
).split()

# Keywords near a candidate, or in its path, that indicate whether it is a live credential.
_SECRET_CUES = "token|secret|key|password|passwd|passphrase|pwd|auth|bearer|credential"
_WEAK_CUES = "auth|bearer|credential|keys|tokens"
_HARMLESS_CUES = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|id|version|revision|example"
)
_SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?/|readme"
_CONFIG_PATHS = r"\.env|config|settings|secret|credential|deploy|prod"

# Any other value is a candidate if it follows a cue and a *prefix*: an assignment, "is" or
# whitespace. The last two also occur in prose, so they exclude plain words and setting names.
_CUE = f"(?i:(?:{_SECRET_CUES})s?)"
_OPERATOR = "(?::=|=>|[:=])"
_ASSIGNMENT_PREFIX = (
    rf"""(?:(?<={_CUE})["']?\s*+(?>{_OPERATOR})|(?<={_CUE}=)>?+)\h*+["']?"""
)
_PROSE_PREFIX = (
    rf"""(?<={_CUE})["']?(?:\s*+{_OPERATOR}|\s++(?i:is):?)?\s++["']?"""
    r"""(?=[^\s"']*?(?:\d|[a-z][A-Z]|[!#$%&*+?@^~]\w))"""
    rf"""(?![\w.-]++["']?\h*+[:=]|{_LONG_TOKEN}[^\w\s]*+(?!\w))"""
)

# Prefilter on cue suffixes, which rejects nearly every position far more cheaply than full cues.
_CUE_SUFFIXES = "|".join(cue[-3:] for cue in _SECRET_CUES.split("|"))
_CUE_LOOKBEHIND = rf"(?!\w)(?<=[A-Za-z=])(?<=(?i:(?:{_CUE_SUFFIXES})s?)=?)"

# A lookbehind cannot span unbounded whitespace, so the match includes its prefix as group 1.
_DELIMITED = f"{_KEY_BLOCK}|{_WEB_TOKEN}|{_URL_PASSWORD}"
CANDIDATE_PATTERN = (
    rf"""{_CUE_LOOKBEHIND}({_ASSIGNMENT_PREFIX}|{_PROSE_PREFIX})(?:{_DELIMITED}|[^\s"']{{8,}}+)"""
    rf"|(?<![\w+/-])(?:{_DELIMITED}|{_LONG_TOKEN}|{_ACCESS_KEY})"
)

# Credential prefixes used by well-known services.
ISSUER_PREFIXES = (
    "AKIA",
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk-",
    "sk_live_",
    "AIza",
)

_CLASS_RUNS = r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"


def features(finding: Column) -> Column:
    """Return a finding's features as an array of doubles. Null fields are treated as empty."""
    value, before, after, path = (
        F.coalesce(finding[field], F.lit(""))
        for field in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def has_preceding_cue(cues: str) -> Column:
        return before.rlike(rf"(?i)(?:{cues})s?(?: is)?[\W_]*\z")

    words_longest_first = sorted(DICTIONARY, key=len, reverse=True)
    feature_cols = [
        length,
        # Character transitions
        F.regexp_count(value, F.lit(_CLASS_RUNS)) / length,
        F.regexp_count(value, F.lit(r"(?=\d[A-Za-z]|[A-Za-z]\d).")) / length,
        F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9a-fA-F-]"),
        # Dictionary coverage
        match_ratio(f"(?i){'|'.join(words_longest_first)}"),
        # Known formats
        value.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        value.rlike("^(?:eyJ|-----BEGIN)"),
        value.rlike(r"^[$<{%\[]|[(\[]"),
        # Path
        path.rlike(f"(?i){_SAMPLE_PATHS}"),
        path.rlike(f"(?i){_CONFIG_PATHS}"),
        # Surrounding context
        has_preceding_cue(_SECRET_CUES),
        has_preceding_cue(_WEAK_CUES),
        has_preceding_cue(f"(?<![a-z])(?:{_HARMLESS_CUES})"),
        before.rlike(rf"""{_OPERATOR}\s*["']?\z"""),
        before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        after.rlike(r"(?i)^\W*(?:example|dummy|fake|placeholder)|^\.[a-z]{2,4}\b"),
    ]
    return F.array(*[feature.cast("double") for feature in feature_cols])

"""Declared schemas of the raw collections and of the clean tables the ingest jobs write.

Raw tables are exports of a document store; every collection carries ``_id``, a 24-hex document id whose
first 8 hex digits are the load time in Unix seconds, so ordering by ``_id`` is load order.
"""

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


REVIEW = _struct(
    ("_id", S), ("review_id", S), ("user_id", S), ("business_id", S), ("stars", L), ("date", S),
    ("text", S), ("useful", L), ("funny", L), ("cool", L), ("type", S),
)

REVIEWER = _struct(
    ("_id", S), ("user_id", S), ("name", S), ("review_count", L), ("member_since", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("average_stars", D),
    ("elite", T.ArrayType(S)), ("type", S),
)

BUSINESS = _struct(
    ("_id", S), ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L),
    ("is_open", L), ("categories", T.ArrayType(S)), ("type", S),
)

CHECKIN = _struct(("_id", S), ("business_id", S), ("time", T.ArrayType(S)), ("type", S))

TIP = _struct(
    ("_id", S), ("user_id", S), ("business_id", S), ("text", S), ("date", S), ("likes", L), ("type", S),
)

NETWORK_USER = _struct(("id", S))

NETWORK_EDGE = _struct(("src", S), ("dst", S))

SENTIMENT_LEXICON = _struct(("token", S), ("kind", S), ("value", D))

TAG_LEXICON = _struct(("token", S), ("tag", S))

RAW = {
    "review": REVIEW,
    "reviewer": REVIEWER,
    "business": BUSINESS,
    "checkin": CHECKIN,
    "tip": TIP,
    "network_user": NETWORK_USER,
    "network_edge": NETWORK_EDGE,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "tag_lexicon": TAG_LEXICON,
}

# The clean review table written by ingest_reviews and kept current by the upsert and stream jobs.
CLEAN_REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", L), ("review_date", T.DateType()),
    ("text", S), ("useful", L), ("funny", L), ("cool", L), ("loaded_id", S),
)

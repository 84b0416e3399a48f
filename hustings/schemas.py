"""Schemas of the raw tables, the typed tables and the feature table.

Column names are French because they are the names the exported feature
table and the models use (``sortant`` incumbent, ``dissident`` runs against their own
party, ``date_premier_tour`` first-round date, ``preoccupationN`` the Nth
voter concern, ``circonscription`` district).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS, DB = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DoubleType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw inputs
# The four CSV-born tables keep CSV text: dates dd/MM/yyyy, booleans '0'/'1'.
RAW_CANDIDATES = struct(
    ("id", L), ("prenom", S), ("nom", S), ("sexe", S), ("date_naissance", S),
    ("id_twitter", S), ("username", S), ("compte_verifie", S),
    ("date_creation_compte", S),
)
RAW_CANDIDACIES = struct(
    ("id", L), ("id_candidat", L), ("annee_election", I),
    ("nom_annee_election", S), ("code_departement", I),
    ("code_circonscription", S), ("sortant", S), ("dissident", S),
    ("resultat_election", S),
)
RAW_ALIASES = struct(("nom_annee_election", S), ("nom_derniere_election", S))
RAW_ELECTIONS = struct(
    ("annee", I), ("date_premier_tour", S),
    ("parti_vainqueur_presidentielles", S), ("preoccupation1", S),
    ("preoccupation2", S), ("preoccupation3", S),
)

_ENTITY = struct(("id", S), ("name", S), ("description", S))
POST = struct(
    ("id", S),
    ("text", S),
    ("created_at", TS),
    ("attachments", struct(("media_keys", T.ArrayType(S)))),
    ("author_id", L),
    ("context_annotations", T.ArrayType(struct(("domain", _ENTITY), ("entity", _ENTITY)))),
    ("conversation_id", L),
    ("entities", struct(
        ("hashtags", T.ArrayType(struct(("start", I), ("end", I), ("tag", S)))),
        ("mentions", T.ArrayType(struct(("start", I), ("end", I), ("username", S), ("id", S)))),
        ("urls", T.ArrayType(struct(
            ("start", I), ("end", I), ("url", S), ("expanded_url", S),
            ("display_url", S), ("media_key", S), ("status", I), ("unwound_url", S),
        ))),
        ("annotations", T.ArrayType(struct(
            ("start", I), ("end", I), ("probability", DB), ("type", S),
            ("normalized_text", S),
        ))),
    )),
    ("geo", struct(("place_id", S))),
    ("in_reply_to_user_id", L),
    ("lang", S),
    ("possibly_sensitive", B),
    ("public_metrics", struct(
        ("retweet_count", I), ("reply_count", I), ("like_count", I), ("quote_count", I),
    )),
    ("reply_settings", S),
    ("source", S),
    ("withheld", S),
)
# One row per post element read from an archive file, tagged with the file.
ARCHIVED_POSTS = T.StructType([T.StructField("archive", S, True)] + POST.fields)
# The older, scored archive layout adds a sentiment label and polarity.
SCORED_POST = T.StructType(POST.fields + [T.StructField("label", S, True), T.StructField("polarity", DB, True)])
# One landed API response page.
API_PAGES = struct(
    ("id_twitter", L), ("year", I), ("page", I), ("fetched_at", TS),
    ("result_count", I), ("next_token", S), ("data", T.ArrayType(POST)),
)
ARCHIVE_LISTING = struct(("path", S), ("length", L), ("modification_time", TS))
# One line of the official result lists.
OFFICIAL_RESULTS = struct(
    ("id", L), ("annee", I), ("code_circonscription", S), ("prenom", S), ("nom", S),
    ("date_naissance", S), ("nuance", S), ("voix", I),
)

RAW_TABLES = {
    "candidats": RAW_CANDIDATES,
    "affiliation_elections": RAW_CANDIDACIES,
    "denomination_partis": RAW_ALIASES,
    "contexte_elections": RAW_ELECTIONS,
    "tweets_archives": ARCHIVED_POSTS,
    "pages_api": API_PAGES,
    "fichiers_archives": ARCHIVE_LISTING,
    "resultats_officiels": OFFICIAL_RESULTS,
}

# ------------------------------------------------------------- typed tables
CANDIDATES = struct(
    ("id", L), ("prenom", S), ("nom", S), ("sexe", S), ("date_naissance", D),
    ("id_twitter", L), ("username", S), ("compte_verifie", B),
    ("date_creation_compte", D),
)
CANDIDACIES = struct(
    ("id", L), ("id_candidat", L), ("annee_election", I),
    ("nom_annee_election", S), ("code_departement", I),
    ("code_circonscription", S), ("sortant", B), ("dissident", B),
    ("resultat_election", B),
)
ELECTIONS = struct(
    ("annee", I), ("date_premier_tour", D),
    ("parti_vainqueur_presidentielles", S), ("preoccupation1", S),
    ("preoccupation2", S), ("preoccupation3", S),
)
POSTS = struct(
    ("tweet_id", L), ("author_id", L), ("publication_date", D),
    ("like_counts", I), ("reply_counts", I), ("retweet_counts", I),
    ("quote_counts", I), ("reply_settings", S), ("possibly_sensitive", B),
    ("label", S), ("polarity", DB), ("content", S), ("tags", T.ArrayType(S)),
)
POST_TABLE_COLUMNS = [f.name for f in POSTS.fields]

# ------------------------------------------------------- engagement columns
# The six scopes, in output order: the election's calendar year, the 21 and
# the 7 days up to the first round, and the year's posts on each concern.
SCOPES = ["elec_period", "reserve_period", "last_week", "1st_concern", "2nd_concern", "3rd_concern"]
# Output name of each aggregated counter, and the public_metrics field.
METRICS = [("likes", "like_count"), ("retweets", "retweet_count")]
COUNT_COLUMNS = [f"nb_tweets_{s}" for s in SCOPES]
STAT_COLUMNS = COUNT_COLUMNS + [
    f"{stat}_{metric}_{scope}"
    for metric, _ in METRICS
    for scope in SCOPES
    for stat in ("sum", "max", "avg")
]

PROFILE_COLUMNS = [
    "id_candidat", "prenom", "nom", "sexe", "date_naissance", "id_twitter",
    "compte_verifie", "date_creation_compte", "annee_election",
    "date_premier_tour", "nom_annee_election", "nom_derniere_election",
    "sortant", "dissident", "parti_vainqueur_presidentielles",
    "resultat_election",
]
FEATURE_TABLE_COLUMNS = PROFILE_COLUMNS + STAT_COLUMNS

FEATURE_TABLE = T.StructType(
    [
        T.StructField(n, t, True)
        for n, t in [
            ("id_candidat", L), ("prenom", S), ("nom", S), ("sexe", S),
            ("date_naissance", D), ("id_twitter", L), ("compte_verifie", B),
            ("date_creation_compte", D), ("annee_election", I),
            ("date_premier_tour", D), ("nom_annee_election", S),
            ("nom_derniere_election", S), ("sortant", B), ("dissident", B),
            ("parti_vainqueur_presidentielles", I), ("resultat_election", B),
        ]
    ]
    + [T.StructField(n, L, True) for n in STAT_COLUMNS]
)

# Columns of a merged (account, election) archive.
MERGED_POSTS = struct(
    ("id_twitter", L), ("year", I), ("tweet_id", L), ("created_at", TS),
    ("text", S), ("like_count", I), ("retweet_count", I), ("reply_count", I),
    ("quote_count", I), ("origin", S),
)
MERGED_POST_COLUMNS = [f.name for f in MERGED_POSTS.fields]

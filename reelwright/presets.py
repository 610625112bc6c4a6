"""Default settings for the film jobs. Operators receive these values as arguments."""

# Marker for missing values in the title files.
NULL_SENTINEL = "\\N"

# Accent replacements used in basic title cleaning.
TITLE_SUBSTITUTIONS = {"á": "a", "é": "e", "ớ": "o", "ú": "u"}

# Release year buckets, with inclusive bounds.
YEAR_RANGES = (
    (1915, 1929),
    *((start, start + 9) for start in range(1930, 2020, 10)),
    (2020, 2023),
)

# Literal replacements that convert a lower-case genre string to comma-separated tags. Order matters.
GENRE_RULES = (
    ("film ", ""),
    (" in ", " "),
    (" of ", " "),
    (".", ""),
    ("world war ii", "war"),
    ("biopic", "biography"),
    ("kung fu", "kungfu"),
    ("3-d", "3d"),
    ("neo-noir", "noir"),
    ("/", ", "),
    (" ,", ","),
    (", ", ","),
    ("-", " "),
    ("sci fi", "sci-fi"),
    (" ", ","),
    ("martial,arts", "martial arts"),
)

# Fallback tag for films without a genre.
UNKNOWN_GENRE = "unknown"

# Artefacts of the genre replacements, excluded from features.
STOP_TAGS = ("", "&", "i", "on", "sf", "the", "jidaigeki", "drama[not", "given]")

# Example overrides: prepend three synonyms to the default rules and replace one stop tag.
EXAMPLE_GENRE_RULES = (
    ("science fiction", "sci-fi"),
    ("slasher", "horror"),
    ("coming of age", "youth"),
    *GENRE_RULES,
)
EXAMPLE_STOP_TAGS = (*(tag for tag in STOP_TAGS if tag != "jidaigeki"), "film")

# Genres used as features in the tree model.
KEPT_GENRES = ("biography", "comedy", "drama", "horror", "noir", "sci-fi", "unknown")

# Mapping from lookup response keys to column names.
LOOKUP_FIELDS = {
    "Genre": "genre",
    "Plot": "plot",
    "Actors": "actors",
    "Language": "language",
    "Country": "country",
    "Awards": "awards",
    "BoxOffice": "boxoffice",
    "Rating": "rating",
    "Type": "entry_type",
    "Production": "production",
    "Votes": "lookup_votes",
    "Year": "lookup_year",
}

# Keywords that indicate a win in a lookup response's awards field.
WIN_KEYWORDS = ("win", "won")

# LLM prompt templates by task.
PROMPTS = {
    "plot": "Give me a roughly 100 words plot of the {title} from {year} that has a duration of {runtime} minutes",
    "awards": (
        "Did the movie {title} from {year} with a runtime of {runtime} win any awards? "
        "Please only answer with Yes if it won any awards or with No if it did not."
    ),
}

# Decoding parameters for the LLM client, and the response token limit per task.
GENERATION_SETTINGS = {
    "temperature": 0,
    "top_p": 1,
    "frequency_penalty": 0.5,
    "presence_penalty": 0,
}
MAX_REPLY_TOKENS = {"plot": 128, "awards": 32}

# Delay before retrying a failed call.
RETRY_WAIT_SECONDS = 10

# Baseline model features and the constants used to impute their missing values.
BASELINE_FILL_VALUES = {
    "start_year": 2012,
    "runtime_minutes": 0,
    "num_votes": 0,
    "awards": 0,
    "boxoffice": 0,
}

# The exact 80/20 split shared by all models, and the baseline's approximate split.
SHUFFLE_SEED = 420
TRAIN_FRACTION = 0.8
RANDOM_SPLIT_SEED = 42
RANDOM_HOLDOUT_FRACTION = 0.33

# Sequence length of fixed-window text models, in tokens.
TOKEN_WINDOW = 128

# Minimum probability for a positive strict prediction.
STRICT_THRESHOLD = 0.89

# Ensemble members and their weights, in summation order.
ENSEMBLE_WEIGHTS = {
    "text_1": 0.125,
    "text_2": 0.125,
    "text_3": 0.125,
    "text_4": 0.125,
    "tree": 0.5,
}

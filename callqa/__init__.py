"""callqa: a Spark-native engine for auditing the quality of contact-centre calls.

Transcripts land as speech-to-text JSON files.  The engine splits each call into
customer and agent text, redacts personal data, validates each account's
checklist and prompt files, scores calls with a pluggable evaluator, stores the
verdicts and publishes a deduplicated, numbered report.  Every stage is a
function from DataFrames to DataFrames, so Catalyst plans whole pipelines and
nothing is collected to the driver.
"""

DEFAULT_RUN_TS = "2024-10-15 00:00:00"

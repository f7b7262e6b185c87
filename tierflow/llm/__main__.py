"""Run a corpus job from the command line."""

from tierflow.cli import main
from tierflow.llm import queries

JOBS = (
    queries.url_filters,
    queries.quality_rules,
    queries.quality_classifier,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.embedding_near_dedup,
    queries.token_counts,
    queries.sampled_segmentations,
    queries.binary_token_output,
    queries.best_fit_packing,
)

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        about="Prepare a text corpus for training.",
    )

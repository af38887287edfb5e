"""Command-line interface for the corpus jobs: ``python -m rxloom.llm JOB DATA_DIR [options]``."""

from rxloom.cli import main
from rxloom.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.license_scan,
    jobs.repeat_removal,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.quality_selection,
    jobs.benchmark_contamination,
    jobs.source_mix,
    jobs.token_export,
    jobs.preference_examples,
    jobs.conversation_prefixes,
    jobs.conversation_sharing,
    jobs.url_filtering,
    jobs.periodic_runs,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

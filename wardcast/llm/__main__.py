"""Run a corpus job from the command line: ``python -m wardcast.llm JOB DATA_DIR``."""

from wardcast.__main__ import main
from wardcast.llm.bpe import bpe_round_trip
from wardcast.llm.decontamination import benchmark_overlaps
from wardcast.llm.language_id import language_predictions
from wardcast.llm.licenses import license_matches
from wardcast.llm.near_duplicates import jaccard_components
from wardcast.llm.personal_data import personal_data_spans
from wardcast.llm.quality import quality_grades
from wardcast.llm.repeated_passages import suffix_array_dedup
from wardcast.llm.toxicity import toxicity_scores
from wardcast.llm.vector_search import nearest_embeddings

JOBS = [
    language_predictions,
    quality_grades,
    toxicity_scores,
    license_matches,
    jaccard_components,
    suffix_array_dedup,
    benchmark_overlaps,
    personal_data_spans,
    bpe_round_trip,
    nearest_embeddings,
]

if __name__ == "__main__":
    main(
        jobs=JOBS, about="Jobs that prepare a text corpus for training language models."
    )

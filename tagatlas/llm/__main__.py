"""Command-line entry point for the corpus queries: ``python -m tagatlas.llm --help``."""

from tagatlas.cli import main
from tagatlas.llm import queries

COMMANDS = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.exact_copies,
    queries.simhash_groups,
    queries.line_removals,
    queries.passage_removals,
    queries.source_mix,
    queries.token_trees,
    queries.sequence_layout,
    queries.training_sequences,
)

if __name__ == "__main__":
    main(queries={query.__name__: query for query in COMMANDS})

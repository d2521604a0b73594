"""Run a corpus job from the command line: ``python -m almoner.llm <job> <arguments>``."""

from almoner.__main__ import main
from almoner.llm.divergence import source_divergence
from almoner.llm.language import language_predictions
from almoner.llm.lexical_search import ranked_documents
from almoner.llm.line_dedup import deduplicated_lines
from almoner.llm.near_duplicates import near_duplicate_components
from almoner.llm.quality import perplexity_quality
from almoner.llm.resharding import shard_assignments
from almoner.llm.screening import benchmark_contamination
from almoner.llm.search import nearest_embeddings
from almoner.llm.secret_scan import secret_spans
from almoner.llm.tokenization import token_digests
from almoner.llm.url_filters import url_verdicts
from almoner.llm.word_tokenization import streamed_token_digests

JOBS = (
    url_verdicts,
    language_predictions,
    deduplicated_lines,
    near_duplicate_components,
    perplexity_quality,
    secret_spans,
    benchmark_contamination,
    token_digests,
    shard_assignments,
    nearest_embeddings,
    ranked_documents,
    streamed_token_digests,
    source_divergence,
)

if __name__ == "__main__":
    main(jobs=JOBS)

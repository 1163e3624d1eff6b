"""Reports built on rankings: summaries, attribution, evaluation and size estimates."""

"""DataFrame operators: the clean model, quality checks, analyses and report tables."""

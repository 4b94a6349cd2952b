"""DataFrame operators: verdicts, metrics, reports, graphs, change feeds and the generator."""

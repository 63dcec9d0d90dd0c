"""DataFrame operators: cleaning, sessionizing, summaries, rankings and profiles."""

"""DataFrame-to-DataFrame operators: observations, state, reports, stability, quality."""

"""DataFrame-in, DataFrame-out operators. Storage paths are handled by the jobs in ``thinfile.plans``."""

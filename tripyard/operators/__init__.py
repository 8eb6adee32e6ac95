"""DataFrame-to-DataFrame operators; all compose with ``DataFrame.transform``."""

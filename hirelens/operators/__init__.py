"""DataFrame-to-DataFrame operators: the library's query surface."""

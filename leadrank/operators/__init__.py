"""DataFrame-to-DataFrame operators and the fitted estimators of the library."""

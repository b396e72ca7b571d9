"""DataFrame-to-DataFrame operators of the history merge, hierarchy and reports."""

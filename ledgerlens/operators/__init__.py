"""DataFrame-to-DataFrame operators of the portfolio pipeline and its reports."""

"""DataFrame-to-DataFrame operators: filters, joins, aggregations and analytic
(window) steps.  Plans in ``presswatch.plans`` compose them."""

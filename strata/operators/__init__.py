"""DataFrame -> DataFrame operators: graph closure, access audits, trends,
data-quality reports, data protection, sketches and a learned model."""

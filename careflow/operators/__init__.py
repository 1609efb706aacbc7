"""Generic DataFrame operators: keyed joins, band joins, reshaping, graphs."""

"""Convert incoming or synthetic person records into user change log rows."""

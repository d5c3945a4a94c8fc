"""Car dealer pipeline: normalise raw sale records and build price and customer reports."""

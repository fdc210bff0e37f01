"""dunlin: paired-end DNA read alignment as Spark DataFrame jobs.

Reads land as FASTQ text lines, the genome as FASTA lines and earlier
results as SAM lines.  Every step of alignment -- assembling records,
pairing mates, normalising qualities, seeding, scoring, pairing hits and
writing SAM -- is a DataFrame operator, so Catalyst plans the whole chain
and the work spreads over the cluster by read, seed and genome tile.
"""

from dunlin.options import AlignOptions

__all__ = ["AlignOptions"]

"""Silver layer cleaning, with three tiers for each dataset.

*Simple* drops invalid rows. *Repair* imputes and corrects values instead, and feeds the gold
layer. *Audited* applies strict rules across the eight quality dimensions and also drops outliers.
"""

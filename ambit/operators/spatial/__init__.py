"""Distance joins and the queries built on them: densities, pairs, diameters and nearest centers."""

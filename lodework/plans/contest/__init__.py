"""Classification contest pipeline: feature scaling, PCA, an MLP classifier and submission output."""

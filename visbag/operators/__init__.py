"""DataFrame operators: labels, splits, nearest-centroid assignment,
histograms, classifiers, clustering, metrics, similarity and keypoints."""

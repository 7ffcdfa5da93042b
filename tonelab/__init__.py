"""tonelab: review sentiment classification as Spark DataFrame jobs.

The package reads labelled review lines, unlabelled review files and the side
tables a sentiment classifier needs (stem pairs, document frequencies, an
English word list, a sentiment lexicon and stop words), turns text into
stemmed term counts and weighted sparse features, trains naive Bayes, a
step-wise linear SVM, logistic regression and an exact linear SVM, and labels
new documents.  Every step is a function from DataFrames to DataFrames so that
Catalyst plans the whole chain; only the iterative SVM solver runs per-partition
NumPy code, and it aggregates with ``treeAggregate`` like MLlib's own solvers.
"""

__all__ = ["session", "tables", "queries"]

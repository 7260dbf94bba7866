"""logosift: find which websites share the same or a similar logo, as Spark jobs.

The library is a set of ``DataFrame -> DataFrame`` operators and Column helpers
grouped by concern:

* ``sources``   -- readers and writers for the crawl, scrape, asset and vector tables
* ``functions`` -- Column expressions (URLs, domains, hashes, byte sniffing)
* ``operators`` -- table operators (probing, logo discovery, downloads, hashing,
  dedup, scaling, PCA, agglomerative clustering, image features)
* ``plans``     -- end-to-end jobs composed from the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

SELECT unnest(['business', 'entertainment', 'miscellaneous', 'national', 'politics',
               'science', 'sports', 'startup', 'technology', 'world']) AS category

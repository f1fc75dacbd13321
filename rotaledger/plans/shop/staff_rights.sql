-- Each staff group with the pages it may open or save.
SELECT user_group, needed, 'panel/' || unnest(pages) AS resource
FROM (VALUES ('owner', 'access', ['banner', 'courier', 'wallet', 'levy', 'skin']),
             ('owner', 'modify', ['banner', 'courier', 'wallet', 'levy', 'skin']),
             ('manager', 'access', ['banner', 'courier', 'wallet', 'levy', 'skin']),
             ('manager', 'modify', ['banner', 'skin']),
             ('clerk', 'access', ['banner', 'courier'])) rights (user_group, needed, pages)
